WITH timed AS (
    SELECT *,
        date_diff('microsecond', last_updated, extraction_timestamp) / 1e6 AS age,
        date_diff('microsecond', extraction_timestamp, created_at) / 1e6 AS delay
    FROM price_history
    WHERE extraction_timestamp IS NOT NULL
)
SELECT extraction_timestamp::DATE AS extract_date, count(*) AS row_count,
    count(*) FILTER (age > 3600) AS stale_rows,
    count(DISTINCT coin_id) FILTER (age > 3600) AS stale_coins,
    count(*) FILTER (delay > 3600) AS late_rows,
    median(age) AS median_age_seconds,
    max(age) AS max_age_seconds,
    max(delay) AS max_lag_seconds
FROM timed
GROUP BY ALL
