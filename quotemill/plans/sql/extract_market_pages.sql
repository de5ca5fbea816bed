SELECT batch_id,
    if(count(records) = count(*), 'landed', 'failed') AS status,
    count(*) AS pages,
    count(*) - count(records) AS failed_pages,
    if(count(records) = count(*), sum(records), NULL)::BIGINT AS records_count
FROM {{market_pages_source}}
GROUP BY batch_id
