WITH figures AS (
    SELECT extraction_timestamp::DATE AS extract_date,
        COLUMNS('price|market_cap|volume|supply|^at[hl]$')::DECIMAL(31, 8)
    FROM price_history
)
SELECT extract_date, column_name, count(*) AS row_count,
    count(*) FILTER (figure IS NULL) AS null_count,
    count(*) FILTER (figure = 0) AS zero_count,
    count(*) FILTER (figure < 0) AS negative_count,
    min(figure) AS min_value,
    max(figure) AS max_value
FROM figures UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS(* EXCLUDE (extract_date))))
GROUP BY ALL
