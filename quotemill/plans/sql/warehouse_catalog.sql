WITH whole AS {{history_append}},
relations (table_schema, table_name, table_type) AS (
    VALUES ('public', 'price_history', 'BASE TABLE'), ('staging', 'staged_prices', 'VIEW'),
        ('marts', 'daily_metrics', 'BASE TABLE'), ('marts', 'top_performers', 'BASE TABLE')
), contents (table_name, coin_id, current_price) AS (
    SELECT 'price_history', coin_id, current_price FROM whole
    UNION ALL SELECT 'staged_prices', coin_id, current_price
        FROM (WITH price_history AS (FROM whole) FROM {{staged_prices}})
    UNION ALL SELECT 'daily_metrics', coin_id, current_price FROM {{daily_metrics}}
    UNION ALL SELECT 'top_performers', coin_id, current_price FROM {{union_leaderboards}}
)
SELECT table_schema, table_name, table_type,
    count(coin_id) AS row_count, count(DISTINCT coin_id) AS coins, sum(current_price) AS price_sum
FROM relations LEFT JOIN contents USING (table_name)
GROUP BY ALL
