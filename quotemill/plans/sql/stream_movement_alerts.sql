SELECT coin_id, extraction_timestamp::DATE AS extract_date,
    if(price_change_percentage_24h > 0, 'Strong Pump', 'Strong Dump') AS alert,
    min(extraction_timestamp) AS first_seen,
    max(extraction_timestamp) AS last_seen,
    if(max(price_change_percentage_24h) > 0, max(price_change_percentage_24h), min(price_change_percentage_24h))
        AS peak_change,
    count(*) AS observations
FROM price_history
WHERE current_price IS NOT NULL AND extraction_timestamp IS NOT NULL
    AND (price_change_percentage_24h >= 10 OR price_change_percentage_24h < -10)
GROUP BY ALL
