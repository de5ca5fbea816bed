-- All observed 24-hour changes of each week and tier, from which quantiles are estimated.
SELECT date_trunc('week', extraction_timestamp)::DATE AS week_start,
    ['Large Cap', 'Mid Cap', 'Small Cap', 'Micro Cap']
        [4 - len([bound FOR bound IN [10, 50, 200] IF market_cap_rank <= bound])] AS market_cap_category,
    list(price_change_percentage_24h ORDER BY price_change_percentage_24h) AS changes
FROM price_history
WHERE COLUMNS('^(current_price|extraction_timestamp|price_change_percentage_24h)$') IS NOT NULL
GROUP BY 1, 2
