SELECT count(*) AS total_coins,
    coalesce(sum(current_price)::DOUBLE / count(current_price), 0) AS avg_price,
    coalesce(sum(market_cap), 0)::DECIMAL(38, 0) AS total_market_cap,
    max(extraction_timestamp) AS last_update
FROM {{latest_extraction}}
