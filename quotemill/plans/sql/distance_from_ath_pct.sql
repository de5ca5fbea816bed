SELECT coin_id, extract_date, distance_from_ath_pct FROM {{daily_metrics}}
