-- The kept records of the landed files, in the history's types.
WITH processed_records AS MATERIALIZED {{normalize_records}}
SELECT * FROM {{conform_to_schema}}
