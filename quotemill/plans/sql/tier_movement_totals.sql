SELECT extract_date,
    coalesce(market_cap_category, 'All') AS market_cap_category,
    coalesce(price_movement_category, 'All') AS price_movement_category,
    count(*) AS coin_days, count(DISTINCT coin_id) AS coins, sum(total_volume) AS total_volume
FROM {{dated_days}} AS days
GROUP BY CUBE (extract_date, days.market_cap_category, days.price_movement_category)
HAVING count(*) > 0
