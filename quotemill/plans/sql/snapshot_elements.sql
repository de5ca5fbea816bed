-- Every element of every landed array.
SELECT batch_id, page, (generate_subscripts(items, 1) - 1)::INTEGER AS pos, unnest(items) AS element
FROM {{snapshot_arrays}}
