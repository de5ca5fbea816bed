-- Every history row after cleaning. DuckDB maps letters one to one, so the sharp s is spelled out first.
SELECT * REPLACE (
        upper(replace(symbol, 'ß', 'SS')) AS symbol,
        if(current_price > 0, current_price, NULL) AS current_price,
        if(market_cap > 0, market_cap, NULL) AS market_cap,
        if(total_volume >= 0, total_volume, NULL) AS total_volume,
        if(circulating_supply > 0, circulating_supply, NULL) AS circulating_supply,
        if(total_supply > 0, total_supply, NULL) AS total_supply
    ),
    price_history.current_price IS NOT NULL AS had_price
FROM price_history
