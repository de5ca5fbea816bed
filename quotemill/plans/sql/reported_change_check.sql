WITH compared AS (
    SELECT *, last(id) OVER day_before AS baseline_id, last(current_price) OVER day_before AS baseline
    FROM {{distinct_prices}}
    WINDOW day_before AS (
        PARTITION BY coin_id ORDER BY extraction_timestamp
        RANGE BETWEEN INTERVAL 48 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING
    )
)
SELECT id, coin_id, price_change_percentage_24h AS reported_pct, baseline_id,
    (current_price - baseline)::DOUBLE / baseline::DOUBLE * 100 AS computed_pct,
    (current_price - baseline) * 100 NOT BETWEEN (reported_pct - 1) * baseline AND (reported_pct + 1) * baseline
        AS disagrees
FROM compared
WHERE reported_pct IS NOT NULL
