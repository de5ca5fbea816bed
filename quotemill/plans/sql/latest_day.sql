SELECT * FROM {{daily_metrics}} QUALIFY extract_date = max(extract_date) OVER ()
