SELECT file_name, batch_id, try_strptime(batch_id, '%Y%m%d_%H%M%S') AS started_at, landed_at
FROM raw_snapshots
