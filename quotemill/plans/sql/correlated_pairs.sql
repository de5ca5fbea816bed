SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS common_days,
    corr(a.daily_return, b.daily_return) AS correlation
FROM {{daily_returns}} AS a JOIN {{daily_returns}} AS b ON a.extract_date = b.extract_date AND a.coin_id < b.coin_id
WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
GROUP BY 1, 2
HAVING common_days >= 20 AND correlation >= 0.9 AND NOT isnan(correlation)
