SELECT id, count(*) AS n_records FROM history_export WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
