SELECT count(DISTINCT coin_id) AS unique_coins, count(DISTINCT extract_date) AS unique_dates,
    min(extract_date) AS first_date, max(extract_date) AS last_date
FROM {{daily_metrics}}
