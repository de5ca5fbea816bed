-- Every element with its converted numbers and the reason, if any, for which it is skipped.
WITH numbers AS (
    SELECT batch_id, page, pos,
        bool_or(outcome = 'unconvertible') AS has_bad_number,
        map_from_entries(list((field, as_double))) AS doubles,
        map_from_entries(list((field, as_integer))) AS integers
    FROM {{raw_numbers}}
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN json_type(element) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN NOT list_has_all(
            json_keys(element),
            (SELECT list(key) FROM {{source_keys}} WHERE key <> 'price_change_percentage_7d_in_currency')
        ) THEN 'missing_key'
        WHEN json_type(element, '$.symbol') <> 'VARCHAR' THEN 'bad_symbol'
        WHEN has_bad_number THEN 'bad_number'
    END AS reason
FROM {{snapshot_elements}} LEFT JOIN numbers USING (batch_id, page, pos)
