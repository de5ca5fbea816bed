SELECT coin_id, extract_date, calculated_market_cap FROM {{daily_metrics}}
