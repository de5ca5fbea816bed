SELECT * FROM {{union_leaderboards}} WHERE category = 'Highest Volume'
