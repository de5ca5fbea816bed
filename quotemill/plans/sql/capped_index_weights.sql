-- Cut the weights to a tenth and share the excess among the uncut coins, ten times over.
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, extract_date, coin_id, count(*) OVER day AS coins,
        market_cap / sum(market_cap) OVER day AS raw_weight, raw_weight AS weight
    FROM {{dated_days}}
    WHERE market_cap > 0
    WINDOW day AS (PARTITION BY extract_date)
    UNION ALL
    SELECT pass + 1, extract_date, coin_id, coins, raw_weight,
        if(weight >= 0.1, 0.1, raw_weight
            * (1 - count(*) FILTER (weight >= 0.1) OVER (PARTITION BY extract_date) / 10)
            / sum(raw_weight) FILTER (weight < 0.1) OVER (PARTITION BY extract_date))
    FROM passes
    WHERE pass < 10
)
SELECT extract_date, coin_id, raw_weight, if(coins < 10, 1 / coins, weight) AS weight FROM passes WHERE pass = 10
