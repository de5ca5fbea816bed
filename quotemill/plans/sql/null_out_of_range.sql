SELECT id, current_price, market_cap, circulating_supply, total_supply, total_volume FROM {{cleaned_history}}
