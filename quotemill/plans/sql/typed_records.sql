-- Every processed record as given and in the history's types; doubles go through their shortest text.
SELECT given, batch_id, page, pos, coin_id, symbol, name, market_cap,
    TRY_CAST(market_cap_rank AS INTEGER) AS market_cap_rank,
    TRY_CAST(COLUMNS('^(current_price|price_change_24h|ath|atl)$')::VARCHAR AS DECIMAL(20, 8)),
    TRY_CAST(COLUMNS('^total_volume$')::VARCHAR AS DECIMAL(20, 2)),
    TRY_CAST(COLUMNS('_percentage_')::VARCHAR AS DECIMAL(10, 4)),
    TRY_CAST(COLUMNS('_supply$')::VARCHAR AS DECIMAL(25, 2)),
    TRY_CAST(regexp_extract(
        COLUMNS('^(ath_date|atl_date|last_updated|extraction_timestamp)$')::VARCHAR,
        '^(\d{4}-\d\d-\d\d$|\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?$',
        1
    ) AS TIMESTAMP)
FROM processed_records AS given
