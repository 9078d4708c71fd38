-- presence_by_group: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'outcome' AS grouping, outcome AS group_value, count(bnp) AS present, count(*) AS total, CASE WHEN (count(*)) > 0 THEN CAST(sign(count(bnp)) * ((2 * abs(count(bnp)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS present_pct FROM admission_exports GROUP BY outcome UNION ALL SELECT 'route' AS grouping, type_of_admission_emergency_opd AS group_value, count(bnp) AS present, count(*) AS total, CASE WHEN (count(*)) > 0 THEN CAST(sign(count(bnp)) * ((2 * abs(count(bnp)) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS present_pct FROM admission_exports GROUP BY type_of_admission_emergency_opd
