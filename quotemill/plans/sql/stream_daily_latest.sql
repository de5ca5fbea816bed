SELECT * FROM {{latest_per_coin_day}} WHERE extract_date IS NOT NULL
