SELECT coin_id, date_trunc('hour', extraction_timestamp) AS hour_start,
    first(current_price ORDER BY extraction_timestamp, id) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    last(current_price ORDER BY extraction_timestamp, id) AS close_price,
    count(*) AS observations
FROM price_history
WHERE current_price > 0 AND extraction_timestamp IS NOT NULL
GROUP BY ALL
