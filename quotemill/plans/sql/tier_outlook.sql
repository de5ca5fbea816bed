WITH RECURSIVE tiers AS (
    SELECT ['Large Cap', 'Mid Cap', 'Small Cap', 'Micro Cap'] AS names, unnest(names) AS from_tier
), counted AS (
    SELECT from_tier, to_tier, count(coin_id) AS moves
    FROM (SELECT from_tier, unnest(names) AS to_tier FROM tiers)
    LEFT JOIN (FROM {{tier_steps}} WHERE extract_date = previous_date + 1) USING (from_tier, to_tier)
    GROUP BY ALL
), step AS (
    SELECT *, coalesce(moves / nullif(sum(moves) OVER (PARTITION BY from_tier), 0), (from_tier = to_tier)::DOUBLE)
        AS chance
    FROM counted
), walk AS (
    SELECT from_tier, to_tier, 1 AS horizon_days, chance AS probability FROM step
    UNION ALL
    SELECT walk.from_tier, step.to_tier, horizon_days + 1, sum(probability * chance)
    FROM walk JOIN step ON step.from_tier = walk.to_tier
    WHERE horizon_days < 30
    GROUP BY ALL
)
SELECT from_tier, to_tier, horizon_days, moves, probability
FROM walk JOIN counted USING (from_tier, to_tier)
WHERE horizon_days IN (1, 7, 30)
