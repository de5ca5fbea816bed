SELECT batch_id, page, records AS records_count
FROM {{market_pages_source}}
QUALIFY bool_and(records IS NOT NULL) OVER (PARTITION BY batch_id)
