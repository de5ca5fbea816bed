WITH files AS (
    SELECT batch_id, count(*) AS files, count(*) - count(items) AS bad_files FROM {{snapshot_arrays}} GROUP BY ALL
)
SELECT batch_id, files, bad_files,
    count(pos) AS records_extracted,
    count(pos) FILTER (reason IS NULL) AS records_transformed,
    count(reason) AS records_rejected
FROM files LEFT JOIN {{judged_elements}} USING (batch_id)
GROUP BY ALL
