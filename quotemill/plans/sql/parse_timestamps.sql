SELECT batch_id, page, pos, ath_date, atl_date, last_updated, extraction_timestamp
FROM {{typed_records}}
