WITH observations AS (
    SELECT * FROM {{cleaned_history}}
    WHERE extraction_timestamp IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY coin_id, extraction_timestamp)
), changes AS (
    SELECT *, [symbol, name] IS DISTINCT FROM lag([symbol, name]) OVER series AS starts
    FROM observations
    WINDOW series AS (PARTITION BY coin_id ORDER BY extraction_timestamp)
), numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY coin_id ORDER BY extraction_timestamp))::INTEGER AS version
    FROM changes
)
SELECT coin_id, version, symbol, name, min(extraction_timestamp) AS valid_from,
    lead(valid_from) OVER (PARTITION BY coin_id ORDER BY version) AS valid_to,
    valid_to IS NULL AS is_current, count(*) AS observations
FROM numbered
GROUP BY coin_id, version, symbol, name
