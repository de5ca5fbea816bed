-- What loading file by file stores, but for ids and load times.
SELECT * EXCLUDE (is_valid)
FROM {{conformed_snapshots}}
QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id, page)
