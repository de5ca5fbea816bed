WITH outcomes AS (
    SELECT category, horizon_days, (close_price - current_price)::DOUBLE / current_price::DOUBLE * 100 AS outcome
    FROM (SELECT *, unnest([1, 7]) AS horizon_days FROM {{board_entries}}) AS entries
    LEFT JOIN {{daily_closes}} AS later
        ON later.coin_id = entries.coin_id AND later.extract_date = entries.extract_date + horizon_days
)
SELECT category, horizon_days, count(*) AS entries, count(outcome) AS measured, count(*) FILTER (outcome > 0) AS rose,
    avg(outcome) AS avg_return_pct, median(outcome) AS median_return_pct
FROM outcomes
GROUP BY ALL
