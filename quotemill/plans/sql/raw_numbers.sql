-- Every number field of every object, with what it becomes as a double and as a 64-bit integer.
WITH fields AS (
    SELECT batch_id, page, pos, element,
        unnest((SELECT list(key) FROM {{source_keys}} WHERE is_number)) AS field
    FROM {{snapshot_elements}}
    WHERE json_type(element) = 'OBJECT'
), texts AS (
    SELECT *,
        field IN ('market_cap', 'market_cap_rank') AS is_integer,
        json_type(element, '/' || field) AS kind,
        json_extract_string(element, '/' || field) AS text,
        CASE
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN text
            WHEN kind = 'BOOLEAN' AND text = 'true' THEN '1'
            WHEN kind = 'VARCHAR' AND regexp_full_match(trim(text), '[+-]?\d+') THEN trim(text)
            WHEN kind = 'VARCHAR' AND NOT is_integer
                AND regexp_full_match(trim(text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trim(text)
        END AS digits,
        digits::DOUBLE AS real,
        if(regexp_full_match(digits, '[+-]?\d+'), TRY_CAST(digits AS BIGINT), TRY_CAST(trunc(real) AS BIGINT)) AS whole
    FROM fields
)
SELECT batch_id, page, pos, field, is_integer,
    CASE
        WHEN kind IS NULL THEN 'absent'
        WHEN kind = 'NULL' THEN 'null'
        WHEN kind <> 'VARCHAR' AND real = 0 THEN 'zero_nulled'
        WHEN json_extract(element, '/' || field)::VARCHAR IN ('false', '""', '[]', '{}') THEN 'empty_nulled'
        WHEN real IS NULL OR (is_integer AND whole IS NULL) THEN 'unconvertible'
        WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN 'converted'
        WHEN is_integer AND real <> trunc(real) THEN 'truncated'
        ELSE 'number'
    END AS outcome,
    if(outcome = 'zero_nulled', NULL, real) AS as_double,
    if(outcome = 'zero_nulled', NULL, whole) AS as_integer
FROM texts
