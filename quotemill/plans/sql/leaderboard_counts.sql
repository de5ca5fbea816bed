SELECT category, count(*) AS count FROM {{union_leaderboards}} GROUP BY ALL
