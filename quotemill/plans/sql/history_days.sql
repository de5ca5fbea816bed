-- What each day of the history holds, however it is stored.
SELECT extraction_timestamp::DATE AS extract_date, count(*) AS row_count, count(DISTINCT batch_id) AS batches,
    count(DISTINCT coin_id) AS coins, min(id) AS min_id, max(id) AS max_id, sum(current_price) AS price_sum
FROM price_history
GROUP BY ALL
