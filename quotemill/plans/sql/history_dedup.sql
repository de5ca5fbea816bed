SELECT max(id) AS id, coin_id, extraction_timestamp, last(current_price ORDER BY id) AS current_price,
    count(*) AS copies, count(DISTINCT [current_price]) > 1 AS price_revised
FROM price_history
GROUP BY coin_id, extraction_timestamp, if(extraction_timestamp IS NULL, id, NULL)
