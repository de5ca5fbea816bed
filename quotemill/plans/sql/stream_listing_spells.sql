WITH gaps AS (
    SELECT *, extraction_timestamp > lag(extraction_timestamp) OVER series + INTERVAL 48 HOUR AS starts
    FROM price_history
    WHERE extraction_timestamp IS NOT NULL
    WINDOW series AS (PARTITION BY coin_id ORDER BY extraction_timestamp)
), spells AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY coin_id ORDER BY extraction_timestamp) AS spell FROM gaps
)
SELECT coin_id, min(extraction_timestamp) AS first_seen, max(extraction_timestamp) AS last_seen,
    count(*) AS observations
FROM spells
GROUP BY coin_id, spell
