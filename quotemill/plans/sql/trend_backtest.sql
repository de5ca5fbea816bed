WITH last_prices AS (
    SELECT DISTINCT ON (origin, coin_id, day) origin, coin_id, extraction_timestamp::DATE AS day, current_price AS close
    FROM (SELECT *, 0 AS origin FROM price_archive UNION ALL BY NAME SELECT *, 1 AS origin FROM price_history)
    WHERE current_price IS NOT NULL AND extraction_timestamp IS NOT NULL
    ORDER BY extraction_timestamp DESC, id DESC
), closes AS (
    SELECT DISTINCT ON (coin_id, day) * FROM last_prices WHERE close > 0 ORDER BY origin DESC
), decisions AS (
    SELECT coin_id, fast, slow, day, close::DOUBLE AS price,
        row_number() OVER rule >= slow
            AND sum(close) OVER (rule ROWS fast - 1 PRECEDING) * slow
                > sum(close) OVER (rule ROWS slow - 1 PRECEDING) * fast
            AS holds
    FROM closes, (VALUES (5), (10), (20)) AS fasts (fast), (VALUES (30), (50), (100), (200)) AS slows (slow)
    WINDOW rule AS (PARTITION BY coin_id, fast, slow ORDER BY day)
), steps AS (
    SELECT *, holds <> lag(holds, 1, false) OVER rule AS traded,
        if(lag(holds) OVER rule, price / lag(price) OVER rule, 1) AS move
    FROM decisions
    WINDOW rule AS (PARTITION BY coin_id, fast, slow ORDER BY day)
), accounts AS (
    SELECT *, product(move * if(traded, 0.999, 1)) OVER (PARTITION BY coin_id, fast, slow ORDER BY day) AS value
    FROM steps
)
SELECT coin_id, fast, slow, count(*) FILTER (traded) AS trades, arg_max(value, day) AS final_value,
    min(value) AS lowest_value, arg_max(price, day) / arg_min(price, day) AS hold_value
FROM accounts
GROUP BY ALL
