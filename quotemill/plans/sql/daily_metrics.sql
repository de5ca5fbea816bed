SELECT *,
    try(current_price::DECIMAL(38, 8) * circulating_supply) AS calculated_market_cap,
    nullif(total_volume, 0)::DOUBLE / market_cap * 100 AS volume_to_mcap_ratio,
    if(ath > 0, (current_price - ath)::DOUBLE / ath::DOUBLE * 100, NULL) AS distance_from_ath_pct,
    if(atl > 0, (current_price - atl)::DOUBLE / atl::DOUBLE * 100, NULL) AS distance_from_atl_pct,
    ['Large Cap', 'Mid Cap', 'Small Cap', 'Micro Cap']
        [4 - len([bound FOR bound IN [10, 50, 200] IF market_cap_rank <= bound])] AS market_cap_category,
    ['Strong Pump', 'Pump', 'Stable', 'Dump', 'Strong Dump']
        [5 - len([bound FOR bound IN [10, 5, -5, -10] IF price_change_percentage_24h >= bound])]
            AS price_movement_category
FROM {{latest_per_coin_day}}
