SELECT coin_id, extract_date, close_price, daily_return,
    avg(close_price) OVER week AS avg_7d,
    avg(close_price) OVER month AS avg_30d,
    count(daily_return) OVER month AS returns_30d,
    stddev_samp(daily_return) OVER month AS volatility_30d
FROM {{daily_returns}}
WINDOW week AS (PARTITION BY coin_id ORDER BY extract_date RANGE INTERVAL 6 DAY PRECEDING),
    month AS (PARTITION BY coin_id ORDER BY extract_date RANGE INTERVAL 29 DAY PRECEDING)
