SELECT *, NULL::VARCHAR AS error
FROM (VALUES
    (1, 'price_history', (SELECT count(*) FROM price_history)),
    (2, 'staged_prices', (SELECT count(*) FROM {{staged_prices}})),
    (3, 'daily_metrics', (SELECT count(*) FROM {{daily_metrics}})),
    (4, 'top_performers', (SELECT count(*) FROM {{union_leaderboards}}))
) AS counts (position, table_name, row_count)
