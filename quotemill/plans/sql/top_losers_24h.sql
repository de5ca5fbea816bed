SELECT * FROM {{union_leaderboards}} WHERE category = 'Top Losers 24h'
