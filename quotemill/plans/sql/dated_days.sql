-- The daily mart without its null-dated rows.
SELECT * FROM {{daily_metrics}} WHERE extract_date IS NOT NULL
