WITH closes AS (
    SELECT *, max(close_price) OVER (PARTITION BY coin_id ORDER BY extract_date) AS peak FROM {{daily_closes}}
), worst AS (
    SELECT coin_id, (close_price - peak)::DOUBLE / peak::DOUBLE * 100 AS fall, peak AS peak_price,
        extract_date AS trough_date, close_price AS trough_price
    FROM closes
    WHERE close_price < peak
    QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall, extract_date) = 1
)
SELECT coin_id, coalesce(fall, 0) AS max_drawdown_pct,
    min(extract_date) FILTER (close_price = peak_price) AS peak_date, peak_price, trough_date, trough_price,
    min(extract_date) FILTER (extract_date > trough_date AND close_price >= peak_price) AS recovery_date
FROM closes LEFT JOIN worst USING (coin_id)
GROUP BY ALL
