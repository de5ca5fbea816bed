-- An exact half after an even digit is the one case in which rounding to even goes down.
WITH hundredths AS (
    SELECT *,
        coalesce(price_change_percentage_24h, 0) AS change,
        [
            (round(amount) - if(amount % 2 = 0.5, 1, 0))::BIGINT
            FOR amount IN [coalesce(current_price, 0) * 100, abs(coalesce(price_change_percentage_24h, 0)) * 100]
        ] AS cents
    FROM {{dated_days}}
)
SELECT coin_id, extract_date,
    format('${:,}.{:02d}', cents[1] // 100, cents[1] % 100) AS price_text,
    format('${:,}', coalesce(market_cap, 0)) AS market_cap_text,
    format('{}{}.{:02d}%', if(change >= 0, '+', '-'), cents[2] // 100, cents[2] % 100) AS change_text,
    if(change >= 0, 'positive', 'negative') AS change_class,
    if(change = 0, 'N/A', change_text) AS report_change_text
FROM hundredths
