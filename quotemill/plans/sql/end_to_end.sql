-- The daily mart over a history of the landed batches that hold no violation.
WITH price_history AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY batch_id, page, pos) AS id, * EXCLUDE (page, pos, is_valid), NULL AS created_at
    FROM {{conformed_snapshots}}
    QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id)
)
SELECT * FROM {{daily_metrics}}
