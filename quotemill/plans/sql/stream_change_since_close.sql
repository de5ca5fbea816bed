SELECT id, arrived.coin_id, extraction_timestamp, current_price, extract_date AS close_date, close_price,
    (current_price - close_price)::DOUBLE / close_price::DOUBLE * 100 AS change_pct
FROM history_increment AS arrived
ASOF LEFT JOIN {{daily_closes}} AS closes
    ON arrived.coin_id = closes.coin_id AND extraction_timestamp::DATE > extract_date
WHERE current_price > 0 AND extraction_timestamp IS NOT NULL
