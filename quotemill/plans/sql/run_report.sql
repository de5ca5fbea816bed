SELECT batch_id, records_extracted, batch_id AS extraction_time, records_transformed, batch_id AS processing_time,
    records_loaded, total_records_in_db
FROM {{snapshot_backfill}}
