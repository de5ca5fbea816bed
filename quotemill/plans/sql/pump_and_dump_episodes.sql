SELECT pump.coin_id, pump.extract_date AS pump_date, dump.extract_date AS dump_date,
    pump.price_change_percentage_24h AS pump_pct, dump.price_change_percentage_24h AS dump_pct,
    pump.total_volume AS pump_volume,
    (dump.current_price - pump.current_price)::DOUBLE / pump.current_price::DOUBLE * 100 AS fall_pct
FROM {{dated_days}} AS pump
JOIN {{dated_days}} AS dump ON dump.coin_id = pump.coin_id AND dump.extract_date - pump.extract_date BETWEEN 1 AND 3
WHERE pump_pct >= 10 AND dump_pct < -10
QUALIFY dump_date = min(dump_date) OVER (PARTITION BY pump.coin_id, pump_date)
