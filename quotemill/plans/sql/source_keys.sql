-- The keys of a coin record that are loaded.
SELECT unnest(['id', 'symbol', 'name', 'ath_date', 'atl_date', 'last_updated']) AS key, false AS is_number
UNION ALL
SELECT unnest([
    'current_price', 'market_cap', 'market_cap_rank', 'total_volume', 'price_change_24h',
    'price_change_percentage_24h', 'price_change_percentage_7d_in_currency',
    'circulating_supply', 'total_supply', 'ath', 'atl'
]), true
