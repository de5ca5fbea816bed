SELECT batch_id, page, pos, coin_id, symbol, name, current_price, market_cap, market_cap_rank, total_volume,
    price_change_24h, price_change_percentage_24h, price_change_percentage_7d, circulating_supply, total_supply,
    ath, ath_date, atl, atl_date, last_updated, extraction_timestamp,
    faults IS NULL AS is_valid
FROM {{typed_records}}
LEFT JOIN (SELECT batch_id, page, pos, count(*) AS faults FROM {{load_violations}} GROUP BY ALL)
    USING (batch_id, page, pos)
