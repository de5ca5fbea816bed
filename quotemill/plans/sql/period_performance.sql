SELECT coin_id, period_type, date_trunc(period_type, extract_date)::DATE AS period_start, count(*) AS days,
    first(close_price ORDER BY extract_date) AS first_close, last(close_price ORDER BY extract_date) AS last_close,
    max(close_price) AS high_close, min(close_price) AS low_close,
    (last_close - first_close)::DOUBLE / first_close::DOUBLE * 100 AS return_pct
FROM (SELECT *, unnest(['week', 'month']) AS period_type FROM {{daily_closes}})
GROUP BY 1, 2, 3
