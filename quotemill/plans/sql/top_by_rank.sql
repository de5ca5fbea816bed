SELECT (row_number() OVER (ORDER BY market_cap_rank NULLS LAST, coin_id))::INTEGER AS position,
    name, symbol, current_price, market_cap, market_cap_rank, price_change_percentage_24h
FROM {{latest_day}}
QUALIFY position <= 10
