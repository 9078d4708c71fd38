-- land_raw_exports: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'admission_exports' AS source, true AS landed, (SELECT count(*) FROM admission_exports) AS rows
UNION ALL SELECT 'mortality_exports' AS source, true AS landed, (SELECT count(*) FROM mortality_exports) AS rows
UNION ALL SELECT 'pollution_daily' AS source, true AS landed, (SELECT count(*) FROM pollution_daily) AS rows
UNION ALL SELECT 'column_headings' AS source, true AS landed, (SELECT count(*) FROM column_headings) AS rows
