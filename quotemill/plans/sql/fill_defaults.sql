SELECT coin_id, extract_date,
    coalesce(current_price, 0)::DOUBLE AS price,
    coalesce(market_cap, 0) AS market_cap,
    coalesce(market_cap_rank, 0) AS rank,
    coalesce(price_change_percentage_24h, 0)::DOUBLE AS change_24h
FROM {{daily_metrics}}
