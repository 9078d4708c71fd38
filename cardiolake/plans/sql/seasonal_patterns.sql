-- seasonal_patterns: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT d.season, d.month_name, d.month_num, count(*) AS admissions, count(*) FILTER (WHERE stemi) AS stemi_cases,
    count(*) FILTER (WHERE admission_type = 'Emergency') AS emergencies, CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE outcome = 'Expired')) * ((2 * abs(count(*) FILTER (WHERE outcome = 'Expired')) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mortality_pct, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS avg_los
FROM fact f JOIN dates d ON f.admission_date = d.date_id GROUP BY d.season, d.month_name, d.month_num ORDER BY d.month_num
