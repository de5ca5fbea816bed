WITH spans AS (
    SELECT *, extraction_timestamp::DATE AS extract_date,
        lead(extraction_timestamp) OVER (PARTITION BY coin_id, extract_date ORDER BY extraction_timestamp) AS next_time,
        date_diff('microsecond', extraction_timestamp, coalesce(next_time, (extract_date + 1)::TIMESTAMP)) AS held
    FROM {{distinct_prices}}
)
SELECT coin_id, extract_date,
    first(current_price ORDER BY extraction_timestamp) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    last(current_price ORDER BY extraction_timestamp) AS close_price,
    count(*) AS quotes,
    sum(current_price * held)::DOUBLE / sum(held) AS time_weighted_price
FROM spans
GROUP BY ALL
