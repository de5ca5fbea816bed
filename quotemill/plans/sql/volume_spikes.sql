WITH baselines AS (
    SELECT *, count(*) OVER fortnight AS baseline_days, median(total_volume::DECIMAL(22, 3)) OVER fortnight AS usual
    FROM {{dated_days}}
    WHERE total_volume IS NOT NULL
    WINDOW fortnight AS (
        PARTITION BY coin_id ORDER BY extract_date RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT coin_id, extract_date, total_volume, baseline_days, usual::DOUBLE AS median_volume,
    total_volume::DOUBLE / median_volume AS spike_ratio
FROM baselines
WHERE baseline_days >= 7 AND usual > 0 AND total_volume > 3 * usual
