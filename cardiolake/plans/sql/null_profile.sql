-- null_profile: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT column_name, null_count, CASE WHEN (n) > 0 THEN CAST(sign(null_count) * ((2 * abs(null_count) * 10000 + (n)) // (2 * (n))) AS DOUBLE) / 100 END AS null_pct, CASE WHEN (n) > 0 THEN CAST(sign(null_count) * ((2 * abs(null_count) * 10000 + (n)) // (2 * (n))) AS DOUBLE) / 100 END > 20 AS critical
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS '\0' FROM admission_exports) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
     (SELECT count(*) AS n FROM admission_exports)
WHERE null_count > 0
