-- What the hourly ingest reports of each run, but for the load time.
WITH raw_snapshots AS MATERIALIZED (
    SELECT batch_id || page AS file_name, batch_id, page, body
    FROM {{page_replies}}
    QUALIFY bool_and(body IS NOT NULL) OVER (PARTITION BY batch_id)
), older AS (
    SELECT batch_id, count(*) AS replaced FROM price_history GROUP BY ALL
), runs AS (
    SELECT batch_id,
        CASE refused WHEN true THEN 'load_refused' WHEN false THEN 'loaded' ELSE 'extract_failed' END AS status,
        coalesce(COLUMNS('^records_(extracted|transformed|loaded)$'), 0),
        if(NOT refused, records_loaded - coalesce(replaced, 0), 0) AS growth
    FROM (SELECT DISTINCT batch_id FROM api_responses)
    LEFT JOIN {{snapshot_backfill}} USING (batch_id)
    LEFT JOIN older USING (batch_id)
)
SELECT * EXCLUDE (growth),
    ((SELECT count(*) FROM price_history) + sum(growth) OVER (ORDER BY batch_id))::BIGINT AS total_records_in_db
FROM runs
