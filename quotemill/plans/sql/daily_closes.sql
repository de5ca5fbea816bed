-- Each coin's positive last price of a day.
SELECT coin_id, extract_date, current_price AS close_price, market_cap FROM {{dated_days}} WHERE current_price > 0
