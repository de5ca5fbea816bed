SELECT coin_id, extract_date, price_movement_category FROM {{daily_metrics}}
