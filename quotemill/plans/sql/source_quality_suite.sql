WITH tested AS (
    SELECT 'price_history' AS table_name, count(*) - count(COLUMNS(*)),
        (SELECT count(*) FROM (SELECT id FROM price_history GROUP BY id HAVING count(id) > 1)) AS repeated
    FROM price_history
    UNION ALL
    SELECT 'history_export', count(*) - count(COLUMNS(*)), (SELECT count(*) FROM {{check_unique}})
    FROM history_export
), checks AS (
    SELECT table_name,
        unnest(repeat(['not_null'], 6) || ['unique']) AS check_name,
        unnest(['id', 'coin_id', 'symbol', 'name', 'current_price', 'extraction_timestamp', 'id']) AS column_name,
        unnest([id, coin_id, symbol, name, current_price, extraction_timestamp, repeated]) AS failures
    FROM tested
)
SELECT *, if(failures = 0, 'pass', 'warn') AS status FROM checks
