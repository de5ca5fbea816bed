WITH cells AS (
    SELECT id, to_json(copy) AS copied, to_json(original) AS stored, unnest(json_keys(to_json(copy))) AS column_name
    FROM history_export AS copy JOIN price_history AS original USING (id)
), changes AS (
    SELECT id, string_agg(DISTINCT column_name, ',' ORDER BY column_name) AS changed_columns
    FROM cells
    WHERE json_extract_string(copied, '/' || column_name)
        IS DISTINCT FROM json_extract_string(stored, '/' || column_name)
    GROUP BY id
), exported AS (
    SELECT id, count(*) AS export_rows FROM history_export WHERE id IS NOT NULL GROUP BY id
), findings AS (
    SELECT id,
        CASE
            WHEN id NOT IN (SELECT id FROM price_history) THEN 'unknown'
            WHEN changed_columns IS NOT NULL THEN 'changed'
            WHEN export_rows > 1 THEN 'repeated'
        END AS finding,
        export_rows, changed_columns
    FROM exported LEFT JOIN changes USING (id)
)
SELECT * FROM findings WHERE finding IS NOT NULL
UNION ALL
SELECT id, 'missing', 0, NULL
FROM price_history ANTI JOIN exported USING (id)
WHERE created_at BETWEEN (SELECT min(created_at) FROM history_export) AND (SELECT max(created_at) FROM history_export)
