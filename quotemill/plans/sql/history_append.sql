SELECT * FROM price_history
UNION ALL
SELECT * FROM history_increment
