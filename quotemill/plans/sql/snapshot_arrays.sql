-- Every landed file with the kind of JSON value that it holds and, for an array, its items.
SELECT file_name, batch_id, page,
    json_type(TRY_CAST(body AS JSON)) AS kind,
    if(kind = 'ARRAY', json_extract(TRY_CAST(body AS JSON), '$[*]'), NULL) AS items
FROM raw_snapshots
