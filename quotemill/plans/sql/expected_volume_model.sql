WITH usable AS (
    SELECT *, ln(total_volume) AS log_volume, ln(market_cap) AS a, ln(1 + abs(price_change_percentage_24h)) AS b,
        extract_date > (SELECT max(extract_date) - 14 FROM {{dated_days}}) AS held_out
    FROM {{dated_days}}
    WHERE total_volume > 0 AND market_cap > 0 AND price_change_percentage_24h IS NOT NULL
), fit AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(log_volume) AS mean_volume,
        nullif(var_pop(a) * var_pop(b) - covar_pop(a, b) ** 2, 0) AS determinant,
        (covar_pop(a, log_volume) * var_pop(b) - covar_pop(b, log_volume) * covar_pop(a, b)) / determinant AS weight_a,
        (covar_pop(b, log_volume) * var_pop(a) - covar_pop(a, log_volume) * covar_pop(a, b)) / determinant AS weight_b
    FROM usable
    WHERE NOT held_out
), scored AS (
    SELECT *, (SELECT mean_volume + weight_a * (a - mean_a) + weight_b * (b - mean_b) FROM fit) AS expected_log_volume
    FROM usable
    WHERE held_out
)
SELECT coin_id, extract_date, log_volume, expected_log_volume, total_volume / exp(expected_log_volume) AS volume_ratio
FROM scored
