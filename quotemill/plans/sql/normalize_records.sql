SELECT batch_id, page, pos,
    element ->> 'id' AS coin_id,
    upper(replace(element ->> 'symbol', 'ß', 'SS')) AS symbol,
    element ->> 'name' AS name,
    doubles['current_price'] AS current_price,
    integers['market_cap'] AS market_cap,
    integers['market_cap_rank'] AS market_cap_rank,
    doubles['total_volume'] AS total_volume,
    doubles['price_change_24h'] AS price_change_24h,
    doubles['price_change_percentage_24h'] AS price_change_percentage_24h,
    doubles['price_change_percentage_7d_in_currency'] AS price_change_percentage_7d,
    doubles['circulating_supply'] AS circulating_supply,
    doubles['total_supply'] AS total_supply,
    doubles['ath'] AS ath,
    element ->> 'ath_date' AS ath_date,
    doubles['atl'] AS atl,
    element ->> 'atl_date' AS atl_date,
    element ->> 'last_updated' AS last_updated,
    try_strptime(batch_id, '%Y%m%d_%H%M%S') AS extraction_timestamp
FROM {{judged_elements}}
WHERE reason IS NULL
