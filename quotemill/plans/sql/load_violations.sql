WITH cells AS (
    SELECT batch_id, page, pos, to_json(given) AS before, to_json(typed) AS after,
        unnest(json_keys(to_json(given))) AS column_name
    FROM {{typed_records}} AS typed
), judged AS (
    SELECT batch_id, page, pos, column_name,
        json_extract_string(before, '/' || column_name) AS text,
        CASE
            WHEN column_name IN ('coin_id', 'symbol', 'name') THEN
                CASE WHEN text IS NULL THEN 'null'
                    WHEN length(text) > if(column_name = 'symbol', 10, 100) THEN 'too_long' END
            WHEN text IS NULL OR json_type(after, '/' || column_name) <> 'NULL' THEN NULL
            WHEN column_name IN ('ath_date', 'atl_date', 'last_updated', 'extraction_timestamp') THEN 'bad_timestamp'
            ELSE 'overflow'
        END AS violation
    FROM cells
)
SELECT DISTINCT batch_id, page, pos, column_name, violation
FROM judged
WHERE violation IS NOT NULL
