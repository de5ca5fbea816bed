SELECT extract_date, category, rank, coin_id, symbol, metric_value FROM {{board_entries}}
