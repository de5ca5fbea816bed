SELECT field, outcome, count(*) AS records
FROM {{raw_numbers}}
GROUP BY ALL
