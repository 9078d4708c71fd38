-- table_overview: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT CAST(column_index AS INTEGER) AS position, column_name, (SELECT count(*) FROM admission_exports) AS rows,
    CAST(count(*) OVER () AS INTEGER) AS columns
FROM (SELECT column_name, row_number() OVER () AS column_index FROM (DESCRIBE admission_exports))
