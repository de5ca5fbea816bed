WITH whole AS {{history_append}}
SELECT unnest(['before', 'staged']) AS stage, * FROM {{released_figures}}
UNION ALL
SELECT 'after', * FROM (WITH price_history AS (FROM whole) FROM {{released_figures}})
