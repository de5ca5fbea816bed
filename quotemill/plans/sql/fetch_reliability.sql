SELECT requested_at::DATE AS request_date, outcome,
    count(*) AS requests,
    count(*) FILTER (attempt > 1) AS retries,
    count(DISTINCT batch_id) AS runs,
    avg(elapsed_ms) AS avg_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM {{request_outcomes}}
GROUP BY ALL
