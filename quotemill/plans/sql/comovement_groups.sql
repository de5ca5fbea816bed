WITH RECURSIVE links AS (
    SELECT unnest([coin_a, coin_b]) AS coin_id, unnest([coin_b, coin_a]) AS other FROM {{correlated_pairs}}
), reach AS (
    SELECT DISTINCT coin_id, coin_id AS reached FROM {{daily_closes}}
    UNION
    SELECT reach.coin_id, other FROM reach JOIN links ON links.coin_id = reached
)
SELECT coin_id, min(reached) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.coin_id = reach.coin_id) AS links
FROM reach
GROUP BY coin_id
