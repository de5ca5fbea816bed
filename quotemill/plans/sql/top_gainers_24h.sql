SELECT * FROM {{union_leaderboards}} WHERE category = 'Top Gainers 24h'
