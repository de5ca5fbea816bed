-- A full rebuild over the history and its increment.
WITH whole AS {{history_append}}
SELECT * FROM (WITH price_history AS (FROM whole) FROM {{daily_metrics}})
