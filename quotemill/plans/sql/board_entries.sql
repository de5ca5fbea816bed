-- The daily rows that stand on one of their day's four boards.
WITH candidates AS (
    SELECT *,
        unnest(['Top Gainers 24h', 'Top Losers 24h', 'Highest Volume', 'Top Market Cap']) AS category,
        unnest([price_change_percentage_24h, price_change_percentage_24h, total_volume, market_cap]::DECIMAL(24, 4)[])
            AS metric_value
    FROM {{dated_days}}
)
SELECT extract_date, category,
    row_number() OVER (
        PARTITION BY extract_date, category
        ORDER BY if(category = 'Top Losers 24h', metric_value, -metric_value), coin_id
    ) AS rank,
    coin_id, symbol, name, current_price, metric_value, market_cap_rank
FROM candidates
WHERE metric_value IS NOT NULL
QUALIFY rank <= 10
