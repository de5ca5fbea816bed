SELECT coin_id, count(*) AS days,
    if(var_pop(index_return) > 0, regr_slope(daily_return, index_return), NULL) AS beta,
    if(var_pop(index_return) > 0, regr_intercept(daily_return, index_return), NULL) AS alpha,
    if(var_pop(index_return) > 0 AND var_pop(daily_return) > 0, corr(daily_return, index_return) ** 2, NULL)
        AS r_squared
FROM {{daily_returns}} JOIN {{cap_weighted_index}} USING (extract_date)
WHERE daily_return IS NOT NULL AND index_return IS NOT NULL
GROUP BY coin_id
HAVING count(*) >= 20
