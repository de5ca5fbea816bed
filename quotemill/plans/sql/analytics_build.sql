SELECT *,
    (SELECT count(*) FROM {{top_gainers_24h}}) AS gainers_rows,
    (SELECT count(*) FROM {{top_losers_24h}}) AS losers_rows,
    (SELECT count(*) FROM {{highest_volume}}) AS volume_rows,
    (SELECT count(*) FROM {{top_market_cap}}) AS market_cap_rows,
    (SELECT count(*) FROM {{source_quality_suite}} WHERE table_name = 'price_history' AND failures > 0) AS failed_checks
FROM {{daily_summary}}
