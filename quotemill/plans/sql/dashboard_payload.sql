WITH sections AS (
    SELECT 'overview' AS section, 1 AS position, avg_price AS price, total_market_cap AS market_cap,
        total_coins AS coins, last_update
    FROM {{market_overview}}
    UNION ALL BY NAME
    SELECT 'top_coins' AS section, position, name, symbol, coalesce(current_price, 0) AS price,
        coalesce(market_cap, 0) AS market_cap, coalesce(market_cap_rank, 0) AS rank,
        coalesce(price_change_percentage_24h, 0) AS price_change_percentage_24h
    FROM {{top_by_rank}}
    UNION ALL BY NAME
    SELECT 'top_gainers' AS section, * FROM {{movers_up}}
    UNION ALL BY NAME
    SELECT 'top_losers' AS section, * FROM {{movers_down}}
    UNION ALL BY NAME
    SELECT 'categories' AS section, position, market_cap_category AS name, coins FROM {{tier_distribution}}
)
SELECT section, position, name, symbol, price, market_cap, rank,
    price_change_percentage_24h::DOUBLE AS change_24h, coins, last_update
FROM sections
