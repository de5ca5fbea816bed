-- What becomes of each record of a refused batch once the corrections are applied, but for its id.
WITH refused AS (
    SELECT DISTINCT * FROM processed_records WHERE batch_id IN (SELECT batch_id FROM {{load_violations}})
), corrected AS (
    SELECT DISTINCT ON (batch_id, page, pos) *
    FROM (FROM record_corrections SEMI JOIN refused USING (batch_id, page, pos) UNION ALL BY NAME FROM refused)
    ORDER BY correction_id DESC NULLS LAST
), judged AS (
    WITH processed_records AS (SELECT * EXCLUDE (correction_id) FROM corrected)
    SELECT *, bool_and(is_valid) OVER (PARTITION BY batch_id) AS mended
    FROM {{conform_to_schema}}
    LEFT JOIN (
        SELECT batch_id, page, pos, array_to_string(list_sort(list(column_name || ':' || violation)), ',') AS faults
        FROM {{load_violations}} GROUP BY ALL
    ) USING (batch_id, page, pos)
)
SELECT batch_id, page, pos, correction_id,
    CASE WHEN mended THEN 'loaded' WHEN is_valid THEN 'held' ELSE 'faulty' END AS status,
    faults AS open_violations,
    if(mended, COLUMNS('^(coin_id|symbol|name|current_price|last_updated)$'), NULL)
FROM judged JOIN (SELECT batch_id, page, pos, correction_id FROM corrected) USING (batch_id, page, pos)
