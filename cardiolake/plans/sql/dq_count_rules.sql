-- dq_count_rules: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'row_count' AS rule, count(*) = 15757 AS passed, CAST(count(*) AS VARCHAR) AS observed, '15757' AS expected FROM cleaned
UNION ALL SELECT 'patient_count', count(DISTINCT mrd_no) = 12244, CAST(count(DISTINCT mrd_no) AS VARCHAR), '12244' FROM cleaned
UNION ALL SELECT 'death_count', count(*) FILTER (WHERE outcome = 'Expired') = 1105, CAST(count(*) FILTER (WHERE outcome = 'Expired') AS VARCHAR), '1105' FROM cleaned
