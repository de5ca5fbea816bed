SELECT 'Top Gainers 7d' AS category,
    row_number() OVER (ORDER BY price_change_percentage_7d DESC, coin_id) AS rank,
    coin_id, symbol, name, current_price, price_change_percentage_7d::DECIMAL(24, 4) AS metric_value, market_cap_rank
FROM {{latest_day}}
WHERE price_change_percentage_7d IS NOT NULL
QUALIFY rank <= 10
