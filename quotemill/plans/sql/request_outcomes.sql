-- Every logged request with how it ended.
SELECT *,
    CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status = 429 THEN 'rate_limited'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN 'ok'
        ELSE 'bad_body'
    END AS outcome
FROM api_responses
