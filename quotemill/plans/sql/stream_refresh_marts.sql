WITH whole AS {{history_append}}, boards AS (
    WITH price_history AS (FROM whole) FROM {{union_leaderboards}}
), daily AS (
    SELECT *, extract_date = max(extract_date) OVER () AS is_latest FROM {{incremental_mart_refresh}}
)
SELECT daily.coin_id, extract_date, daily.current_price, market_cap, total_volume, price_change_percentage_24h,
    market_cap_category, price_movement_category,
    max(rank) FILTER (category = 'Top Gainers 24h') AS gainer_rank,
    max(rank) FILTER (category = 'Top Losers 24h') AS loser_rank,
    max(rank) FILTER (category = 'Highest Volume') AS volume_rank,
    max(rank) FILTER (category = 'Top Market Cap') AS cap_rank
FROM daily LEFT JOIN boards ON is_latest AND boards.coin_id = daily.coin_id
GROUP BY ALL
