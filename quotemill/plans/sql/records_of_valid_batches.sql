-- What loading whole batches stores, but for ids and load times.
SELECT DISTINCT * EXCLUDE (is_valid)
FROM {{conform_to_schema}}
QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id)
