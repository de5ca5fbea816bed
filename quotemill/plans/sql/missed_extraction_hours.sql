WITH covered AS (
    SELECT date_trunc('hour', extraction_timestamp) AS hour, count(DISTINCT coin_id) AS coins_before
    FROM price_history
    WHERE batch_id IS NOT NULL AND extraction_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT hour + INTERVAL 1 HOUR AS gap_start, lead(hour) OVER (ORDER BY hour) AS gap_end,
    date_diff('hour', gap_start, gap_end) AS missed_hours, coins_before
FROM covered
QUALIFY missed_hours > 0
