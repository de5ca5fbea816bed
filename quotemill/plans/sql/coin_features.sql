-- What the segments are learned from.
SELECT coin_id,
    avg(ln(market_cap)) AS log_cap,
    avg(ln(total_volume / market_cap)) AS log_turnover,
    avg(ln(1 + abs(price_change_percentage_24h))) AS log_move
FROM {{dated_days}}
WHERE market_cap > 0 AND total_volume > 0 AND price_change_percentage_24h IS NOT NULL
GROUP BY coin_id
