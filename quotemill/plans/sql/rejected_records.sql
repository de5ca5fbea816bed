SELECT batch_id, page, pos,
    if(json_type(element, '$.id') = 'VARCHAR', json_extract_string(element, '$.id'), 'unknown') AS coin_id,
    reason
FROM {{judged_elements}}
WHERE reason IS NOT NULL
