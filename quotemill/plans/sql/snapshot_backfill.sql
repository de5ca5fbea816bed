WITH batches AS (
    SELECT *, batch_id IN (SELECT batch_id FROM {{conformed_snapshots}} WHERE NOT is_valid) AS refused
    FROM {{reject_bad_records}}
)
SELECT *,
    if(refused, 0, records_transformed) AS records_loaded,
    (sum(records_loaded) OVER (ORDER BY batch_id))::BIGINT AS total_records_in_db
FROM batches
