SELECT extract_date, count(*) AS coins,
    sum(market_cap)::DECIMAL(38, 0) AS total_market_cap,
    sum(total_volume) AS total_volume,
    count(*) FILTER (price_change_percentage_24h > 0) AS advancers,
    count(*) FILTER (price_change_percentage_24h < 0) AS decliners,
    median(price_change_percentage_24h::DOUBLE) AS median_change_pct
FROM {{dated_days}}
GROUP BY extract_date
