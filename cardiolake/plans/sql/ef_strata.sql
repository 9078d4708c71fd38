-- ef_strata: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT CASE WHEN ef IS NULL THEN '5. Not Measured' WHEN ef >= 55 THEN '1. Normal EF (55%+)' WHEN ef >= 40 THEN '2. Mildly Reduced (40-54%)' WHEN ef >= 30 THEN '3. Moderately Reduced (30-39%)' ELSE '4. Severely Reduced (under 30%)' END AS ef_category, count(*) AS patients, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS avg_los, CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE outcome = 'Expired')) * ((2 * abs(count(*) FILTER (WHERE outcome = 'Expired')) * 10000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS mortality_pct
FROM fact GROUP BY 1 ORDER BY 1
