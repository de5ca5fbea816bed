-- Every close with the return and the market cap that the calendar day before gives it, if any.
SELECT today.coin_id, today.extract_date, today.close_price,
    (today.close_price - before.close_price)::DOUBLE / before.close_price::DOUBLE AS daily_return,
    before.market_cap AS weight
FROM {{daily_closes}} AS today
LEFT JOIN {{daily_closes}} AS before ON before.coin_id = today.coin_id AND before.extract_date = today.extract_date - 1
