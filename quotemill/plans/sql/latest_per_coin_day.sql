SELECT DISTINCT ON (coin_id, extract_date)
    coin_id, symbol, name, extraction_timestamp::DATE AS extract_date,
    * EXCLUDE (id, coin_id, symbol, name, ath_date, atl_date, last_updated, extraction_timestamp, created_at)
FROM {{staged_prices}}
ORDER BY extraction_timestamp DESC, id DESC
