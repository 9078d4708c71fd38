-- duplicate_rows: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT (SELECT count(*) FROM admission_exports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admission_exports)) AS duplicates
