WITH entries AS (
    SELECT batch_id, element, unnest(json_keys(element)) AS field FROM {{snapshot_elements}}
)
SELECT field,
    CASE json_type(element, '/' || field)
        WHEN 'NULL' THEN 'null'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    count(*) AS records,
    count(DISTINCT batch_id) AS batches,
    min(batch_id) AS first_batch,
    max(batch_id) AS last_batch,
    field IN (SELECT key FROM {{source_keys}}) AS is_loaded
FROM entries
GROUP BY 1, 2
