SELECT coin_id, extract_date, distance_from_atl_pct FROM {{daily_metrics}}
