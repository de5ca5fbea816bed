-- Every page with its first good reply among three attempts.
SELECT batch_id, page,
    min(attempt) FILTER (outcome = 'ok' AND attempt BETWEEN 1 AND 3) AS attempt,
    arg_min(body, attempt) FILTER (outcome = 'ok' AND attempt BETWEEN 1 AND 3) AS body
FROM {{request_outcomes}}
GROUP BY batch_id, page
