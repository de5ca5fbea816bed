-- The true counts that the coverage sketches estimate.
WITH periods AS (
    SELECT *, extraction_timestamp::DATE AS day,
        unnest(['day', 'week', 'all']) AS period_type,
        unnest([day, date_trunc('week', day)::DATE, (SELECT min(extraction_timestamp)::DATE FROM price_history)])
            AS period_start
    FROM price_history
    WHERE extraction_timestamp IS NOT NULL
)
SELECT period_type, period_start, count(*) AS row_count, count(DISTINCT coin_id) AS coins,
    count(DISTINCT (coin_id, last_updated)) FILTER (last_updated IS NOT NULL) AS quotes
FROM periods
GROUP BY ALL
