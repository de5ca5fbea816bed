-- Files and processed JSON lose nothing.
SELECT * FROM {{normalize_records}}
