WITH steps AS (
    SELECT *, (close_price - lag(close_price) OVER (PARTITION BY coin_id ORDER BY extract_date))::DOUBLE AS step
    FROM {{daily_closes}}
), pasts AS (
    SELECT *, list(close_price::DOUBLE) OVER series AS prices, list(step) FILTER (step IS NOT NULL) OVER series AS moves
    FROM steps
    WINDOW series AS (PARTITION BY coin_id ORDER BY extract_date)
), averages AS (
    SELECT *,
        list_reduce([greatest(move, 0) FOR move IN moves], lambda mean, next: mean + (next - mean) / 14) AS gain,
        list_reduce([greatest(-move, 0) FOR move IN moves], lambda mean, next: mean + (next - mean) / 14) AS loss
    FROM pasts
)
SELECT coin_id, extract_date, close_price,
    list_reduce(prices, lambda mean, next: mean + (next - mean) * 2 / 13) AS ema_12,
    list_reduce(prices, lambda mean, next: mean + (next - mean) * 2 / 27) AS ema_26,
    100 * gain / nullif(gain + loss, 0) AS rsi_14
FROM averages
