SELECT coin_id, extract_date,
    lag(extract_date) OVER series AS previous_date,
    lag(circulating_supply) OVER series AS previous_supply,
    circulating_supply,
    (circulating_supply - previous_supply)::DOUBLE / previous_supply::DOUBLE * 100 AS change_pct,
    circulating_supply > total_supply AS exceeds_total
FROM {{dated_days}}
WHERE circulating_supply > 0
WINDOW series AS (PARTITION BY coin_id ORDER BY extract_date)
QUALIFY abs(circulating_supply - previous_supply) >= previous_supply * 0.01
