WITH counted AS (
    SELECT *, date_trunc('hour', created_at) AS load_hour, count(id) OVER (PARTITION BY load_hour, id) AS copies
    FROM history_export
)
SELECT load_hour, count(*) AS row_count,
    count(*) - count(id) AS null_id,
    count(*) - count(coin_id) AS null_coin_id,
    count(*) - count(symbol) AS null_symbol,
    count(*) - count(name) AS null_name,
    count(*) - count(current_price) AS null_price,
    count(*) - count(extraction_timestamp) AS null_time,
    count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
    if(null_id + null_coin_id + null_symbol + null_name + null_price + null_time + repeated_ids = 0, 'pass', 'warn')
        AS status
FROM counted
GROUP BY load_hour
