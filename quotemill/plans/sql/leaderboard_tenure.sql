WITH steps AS (
    SELECT *, extract_date - 1 IS DISTINCT FROM lag(extract_date) OVER series AS starts
    FROM {{daily_leaderboards}}
    WINDOW series AS (PARTITION BY category, coin_id ORDER BY extract_date)
), runs AS (
    SELECT *, max(extract_date) FILTER (starts) OVER (PARTITION BY category, coin_id ORDER BY extract_date) AS since
    FROM steps
)
SELECT category, coin_id, count(*) AS days_on_board, count(*) FILTER (rank = 1) AS days_first, min(rank) AS best_rank,
    min(extract_date) AS first_date, max(extract_date) AS last_date, max(extract_date - since + 1) AS longest_run
FROM runs
GROUP BY ALL
