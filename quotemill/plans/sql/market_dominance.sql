SELECT extract_date, coin_id, market_cap, market_cap_rank,
    rank() OVER by_cap AS cap_rank,
    market_cap / sum(market_cap) OVER day * 100 AS dominance_pct,
    sum(market_cap) OVER by_cap / sum(market_cap) OVER day * 100 AS cumulative_pct
FROM {{dated_days}}
WHERE market_cap > 0
WINDOW day AS (PARTITION BY extract_date), by_cap AS (PARTITION BY extract_date ORDER BY market_cap DESC)
