-- first_rows: expected result over the raw exports
SELECT * FROM admission_exports ORDER BY source_file, source_line LIMIT 5
