SELECT coin_id, extract_date, market_cap_category FROM {{daily_metrics}}
