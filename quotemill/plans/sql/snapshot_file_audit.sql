SELECT file_name, batch_id, page,
    CASE
        WHEN kind IS NULL THEN 'invalid_json'
        WHEN kind <> 'ARRAY' THEN 'not_array'
        WHEN len(items) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    len(items) AS elements,
    len([item FOR item IN items IF json_type(item) = 'OBJECT']) AS objects,
    len(list_distinct([json_extract_string(item, '$.id') FOR item IN items IF json_type(item, '$.id') = 'VARCHAR']))
        AS distinct_coins
FROM {{snapshot_arrays}}
