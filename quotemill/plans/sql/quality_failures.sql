SELECT 'not_null' AS check_name, column_name, id, coin_id, extraction_timestamp, 1::BIGINT AS n_records
FROM {{check_not_null}}
UNION ALL
SELECT 'unique', 'id', id, NULL, NULL, n_records FROM {{check_unique}}
