SELECT * FROM {{union_leaderboards}} WHERE category = 'Top Market Cap'
