SELECT batch_id,
    count(*) AS total_coins,
    count(DISTINCT coin_id) AS distinct_coins,
    coalesce(sum(current_price)::DOUBLE / count(current_price), 0) AS avg_price,
    coalesce(sum(market_cap), 0)::DECIMAL(38, 0) AS total_market_cap,
    max(extraction_timestamp) AS last_update,
    batch_id = max(batch_id) OVER () AS is_latest
FROM price_history
WHERE batch_id IS NOT NULL
GROUP BY batch_id
