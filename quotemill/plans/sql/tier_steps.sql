-- Each ranked daily row beside the coin's previous ranked row.
SELECT coin_id, extract_date, lag(extract_date) OVER series AS previous_date,
    lag(market_cap_rank) OVER series AS from_rank, market_cap_rank AS to_rank,
    lag(market_cap_category) OVER series AS from_tier, market_cap_category AS to_tier
FROM {{dated_days}}
WHERE market_cap_rank IS NOT NULL
WINDOW series AS (PARTITION BY coin_id ORDER BY extract_date)
