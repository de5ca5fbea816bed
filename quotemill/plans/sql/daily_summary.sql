SELECT count(*) AS total_coins,
    count(DISTINCT extract_date) AS days_of_data,
    sum(current_price)::DOUBLE / count(current_price) AS avg_price
FROM {{daily_metrics}}
