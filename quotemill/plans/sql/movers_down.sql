SELECT (row_number() OVER (ORDER BY price_change_percentage_24h, coin_id))::INTEGER AS position,
    name, symbol, price_change_percentage_24h
FROM {{latest_day}}
WHERE price_change_percentage_24h IS NOT NULL
QUALIFY position <= 5
