WITH steps AS (
    SELECT *, (extract_date - 1, price_movement_category)
        IS DISTINCT FROM (lag(extract_date) OVER series, lag(price_movement_category) OVER series) AS starts
    FROM {{dated_days}}
    WINDOW series AS (PARTITION BY coin_id ORDER BY extract_date)
), days AS (
    SELECT *, max(extract_date) FILTER (starts) OVER (PARTITION BY coin_id ORDER BY extract_date)
        AS start_date FROM steps
)
SELECT coin_id, start_date, max(extract_date) AS end_date, price_movement_category, count(*) AS days,
    end_date = max(end_date) OVER () AS is_current
FROM days
GROUP BY coin_id, start_date, price_movement_category
