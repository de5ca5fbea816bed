SELECT symbol, coin_id, count(*) OVER (PARTITION BY symbol) AS coins,
    min(extraction_timestamp) AS first_seen, max(extraction_timestamp) AS last_seen, min(market_cap_rank) AS best_rank,
    row_number() OVER (PARTITION BY symbol ORDER BY best_rank NULLS LAST, coin_id) = 1 AS is_primary
FROM {{cleaned_history}}
GROUP BY symbol, coin_id
QUALIFY coins > 1
