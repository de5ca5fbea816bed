-- A row is a version from its first build until the first build that sees a later row, if that is another build.
WITH whole AS (SELECT *, 0 AS origin FROM price_history UNION ALL SELECT *, 1 FROM history_increment),
seen AS (
    SELECT *, extraction_timestamp::DATE AS extract_date, (extraction_timestamp, id, origin) AS standing,
        time_bucket(INTERVAL 6 HOURS, created_at - INTERVAL 1 MICROSECOND) + INTERVAL 6 HOURS AS known_from
    FROM (WITH price_history AS (FROM whole) FROM {{cleaned_history}})
    WHERE had_price AND extraction_timestamp IS NOT NULL AND created_at IS NOT NULL
), ended AS (
    SELECT *, min(known_from) OVER (
        PARTITION BY coin_id, extract_date ORDER BY standing DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS known_to
    FROM seen
)
SELECT coin_id, extract_date,
    row_number() OVER (PARTITION BY coin_id, extract_date ORDER BY known_from)::INTEGER AS version,
    known_from, known_to, id, current_price, market_cap, total_volume,
    ['Large Cap', 'Mid Cap', 'Small Cap', 'Micro Cap']
        [4 - len([bound FOR bound IN [10, 50, 200] IF market_cap_rank <= bound])] AS market_cap_category,
    ['Strong Pump', 'Pump', 'Stable', 'Dump', 'Strong Dump']
        [5 - len([bound FOR bound IN [10, 5, -5, -10] IF price_change_percentage_24h >= bound])]
            AS price_movement_category
FROM ended
WHERE known_to IS NULL OR known_to > known_from
