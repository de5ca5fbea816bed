SELECT coin_id, extract_date, market_cap, calculated_market_cap,
    (calculated_market_cap - market_cap)::DOUBLE / market_cap * 100 AS deviation_pct
FROM {{dated_days}}
WHERE abs(calculated_market_cap - market_cap) > market_cap::DECIMAL(19, 0) * 0.05
