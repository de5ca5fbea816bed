WITH cells AS (
    SELECT unnest(['id', 'coin_id', 'symbol', 'name', 'current_price', 'extraction_timestamp']) AS column_name,
        *, to_json(history_export) AS whole_row
    FROM history_export
)
SELECT * EXCLUDE (whole_row) FROM cells WHERE json_type(whole_row, '/' || column_name) = 'NULL'
