-- What a reader of the marts and the dashboard finds after a release.
SELECT * FROM
    (SELECT count(*) AS daily_rows, max(extract_date) AS latest_date, sum(current_price) AS price_sum
        FROM {{daily_metrics}}),
    (SELECT count(*) AS board_rows, sum(metric_value) AS metric_sum FROM {{union_leaderboards}}),
    (SELECT max(extraction_timestamp) AS last_update FROM price_history)
