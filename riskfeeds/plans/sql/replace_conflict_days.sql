-- Every valid day loaded, then the days of January 2024 replaced by their root-code-20 rows.
SELECT * FROM {{raw_conflicts}} r
WHERE NOT (pipeline_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31') OR event_root_code = '20'
