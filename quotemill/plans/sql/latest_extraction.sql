SELECT * FROM price_history QUALIFY extraction_timestamp = max(extraction_timestamp) OVER ()
