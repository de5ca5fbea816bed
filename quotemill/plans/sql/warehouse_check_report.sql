WITH sections AS (
    SELECT 'relations' AS section, position, table_name AS name, row_count AS n FROM {{table_row_counts}}
    UNION ALL BY NAME
    SELECT 'coverage' AS section,
        unnest([1, 2, 3, 4]) AS position,
        unnest(['unique_coins', 'unique_dates', 'first_date', 'last_date']) AS name,
        unnest([unique_coins, unique_dates, NULL, NULL]) AS n,
        unnest([NULL, NULL, first_date, last_date]) AS extract_date
    FROM {{daily_coverage}}
    UNION ALL BY NAME
    SELECT 'leaderboards' AS section, (row_number() OVER (ORDER BY category))::INTEGER AS position,
        category AS name, count AS n
    FROM {{leaderboard_counts}}
    UNION ALL BY NAME
    SELECT 'top_coins' AS section, * FROM {{top_by_rank}} WHERE position <= 5
    UNION ALL BY NAME
    SELECT 'gainers' AS section, * FROM {{movers_up}} WHERE position <= 3
    UNION ALL BY NAME
    SELECT 'losers' AS section, * FROM {{movers_down}} WHERE position <= 3
    UNION ALL BY NAME
    SELECT 'tiers' AS section, position, market_cap_category AS name, coins AS n, avg_price AS current_price
    FROM {{tier_distribution}}
)
SELECT section, position, name AS label, symbol, n, extract_date, current_price AS price, market_cap,
    price_change_percentage_24h AS change_24h
FROM sections
