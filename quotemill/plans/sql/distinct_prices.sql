-- The last loaded positive price of each coin and extraction time.
SELECT * FROM price_history
WHERE current_price > 0 AND extraction_timestamp IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY coin_id, extraction_timestamp)
