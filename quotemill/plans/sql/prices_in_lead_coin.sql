WITH quotes AS {{distinct_prices}}, leader AS (
    SELECT * FROM quotes WHERE coin_id = (
        SELECT coin_id FROM quotes WHERE market_cap_rank = 1 GROUP BY coin_id ORDER BY count(*) DESC, coin_id LIMIT 1
    )
)
SELECT quotes.id, quotes.coin_id, quotes.current_price,
    if(leader.extraction_timestamp + INTERVAL 24 HOUR >= quotes.extraction_timestamp, leader.id, NULL) AS lead_id,
    if(lead_id IS NULL, NULL, leader.current_price) AS lead_price,
    quotes.current_price::DOUBLE / lead_price::DOUBLE AS price_in_lead
FROM quotes ASOF LEFT JOIN leader ON quotes.extraction_timestamp >= leader.extraction_timestamp
