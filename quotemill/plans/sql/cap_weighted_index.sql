SELECT extract_date, count(weight) AS constituents, sum(weight * daily_return) / sum(weight) AS index_return,
    100 * product(1 + coalesce(index_return, 0)) OVER (ORDER BY extract_date) AS index_level
FROM {{daily_returns}}
GROUP BY extract_date
