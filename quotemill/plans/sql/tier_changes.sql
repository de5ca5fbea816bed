SELECT *, if(to_rank < from_rank, 'up', 'down') AS direction FROM {{tier_steps}} WHERE from_tier <> to_tier
