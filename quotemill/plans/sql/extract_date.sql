SELECT id, extraction_timestamp::DATE AS extract_date FROM price_history
