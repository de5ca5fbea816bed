SELECT market_cap_category,
    (row_number() OVER (ORDER BY min(market_cap_rank) NULLS LAST))::INTEGER AS position,
    count(*) AS coins,
    sum(current_price)::DOUBLE / count(current_price) AS avg_price,
    count(*) / max(count(*)) OVER () * 150 + 50 AS bar_height
FROM {{latest_day}}
GROUP BY market_cap_category
