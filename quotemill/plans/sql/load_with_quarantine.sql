SELECT batch_id,
    count(*) AS records,
    count(*) FILTER (is_valid) AS loaded,
    count(*) FILTER (NOT is_valid) AS quarantined,
    sum(current_price) FILTER (is_valid) AS price_sum,
    max(last_updated) FILTER (is_valid) AS newest_quote
FROM (SELECT DISTINCT * FROM {{conform_to_schema}})
GROUP BY batch_id
