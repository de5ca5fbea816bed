SELECT * FROM history_export
WHERE COLUMNS('^(current_price|name|symbol)$') IS NOT NULL
