SELECT row_number() OVER (ORDER BY market_cap_rank NULLS LAST, extract_date NULLS LAST, coin_id) AS position,
    coin_id, extract_date, market_cap_rank, current_price, market_cap
FROM {{daily_metrics}}
