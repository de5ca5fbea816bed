WITH neighbours AS (
    SELECT id, coin_id, extraction_timestamp, current_price,
        lag(current_price) OVER series AS previous_price, lead(current_price) OVER series AS next_price
    FROM {{distinct_prices}}
    WINDOW series AS (PARTITION BY coin_id ORDER BY extraction_timestamp)
)
SELECT *, if(current_price > next_price, 'spike', 'dip') AS direction
FROM neighbours
WHERE previous_price IS NOT NULL AND next_price IS NOT NULL
    AND (current_price >= 3 * greatest(previous_price, next_price)
        OR 3 * current_price <= least(previous_price, next_price))
