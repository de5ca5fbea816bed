-- Every delivery of every source quote; a quote is a coin with a last_updated.
SELECT coin_id, last_updated, id, current_price, extraction_timestamp
FROM price_history
WHERE current_price > 0 AND last_updated IS NOT NULL
