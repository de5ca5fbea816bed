SELECT coin_id, extract_date, volume_to_mcap_ratio FROM {{daily_metrics}}
