WITH usable AS (
    SELECT * FROM (SELECT *, false AS is_new FROM price_history UNION ALL SELECT *, true FROM history_increment)
    WHERE current_price > 0 AND extraction_timestamp IS NOT NULL
)
SELECT coin_id, id, upper(replace(symbol, 'ß', 'SS')) AS symbol, name, current_price, market_cap, market_cap_rank,
    extraction_timestamp,
    CASE WHEN bool_and(is_new) OVER (PARTITION BY coin_id) THEN 'inserted'
        WHEN is_new THEN 'updated' ELSE 'kept' END AS action
FROM usable
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY extraction_timestamp DESC, id DESC, is_new) = 1
