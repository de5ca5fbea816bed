WITH standing AS (
    SELECT *,
        greatest(max(current_price) OVER earlier, max(ath) FILTER (ath > 0) OVER earlier) AS high,
        least(min(current_price) OVER earlier, min(atl) FILTER (atl > 0) OVER earlier) AS low
    FROM {{distinct_prices}}
    WINDOW earlier AS (PARTITION BY coin_id ORDER BY extraction_timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id, coin_id, extraction_timestamp, if(current_price > high, 'high', 'low') AS kind, current_price,
    if(current_price > high, high, low) AS previous_record
FROM standing
WHERE current_price > high OR current_price < low
