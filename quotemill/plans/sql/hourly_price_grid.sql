WITH offers AS (
    SELECT *, unnest(generate_series(
        date_trunc('hour', extraction_timestamp), extraction_timestamp + INTERVAL 24 HOUR, INTERVAL 1 HOUR
    )) AS grid_time
    FROM {{distinct_prices}}
)
SELECT coin_id, grid_time, last(current_price ORDER BY extraction_timestamp) AS price,
    max(extraction_timestamp) AS quoted_at, quoted_at + INTERVAL 1 HOUR <= grid_time AS is_carried
FROM offers
WHERE grid_time >= extraction_timestamp AND grid_time < extraction_timestamp + INTERVAL 24 HOUR
    AND grid_time <= (SELECT max(extraction_timestamp) FROM offers)
GROUP BY coin_id, grid_time
