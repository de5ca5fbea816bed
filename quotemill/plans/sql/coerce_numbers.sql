SELECT batch_id, page, pos, field,
    if(is_integer, NULL, as_double) AS number, if(is_integer, as_integer, NULL) AS whole_number, outcome
FROM {{raw_numbers}}
