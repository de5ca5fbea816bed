SELECT market_cap_category, coins AS count, avg_price, coalesce(format('${:,.2f}', avg_price), 'N/A') AS avg_price_text
FROM {{tier_distribution}}
