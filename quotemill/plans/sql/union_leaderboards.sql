SELECT * EXCLUDE (extract_date)
FROM {{board_entries}}
WHERE extract_date IN (SELECT extract_date FROM {{latest_day}})
