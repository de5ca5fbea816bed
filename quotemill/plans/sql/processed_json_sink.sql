-- Processed JSON loses nothing.
SELECT * FROM processed_records
