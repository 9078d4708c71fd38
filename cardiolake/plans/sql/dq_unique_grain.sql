-- dq_unique_grain: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'unique_grain' AS rule, count(*) - count(DISTINCT sno) - max(CASE WHEN sno IS NULL THEN 1 ELSE 0 END) = 0 AS passed, CAST(count(*) - count(DISTINCT sno) - max(CASE WHEN sno IS NULL THEN 1 ELSE 0 END) AS VARCHAR) AS observed, '0' AS expected FROM cleaned
