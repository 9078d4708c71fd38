-- comorbidity_top: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT diabetes, hypertension, cad, ckd, count(*) AS patients, CASE WHEN (count(los_days)) > 0 THEN CAST(sign(sum(los_days)) * ((2 * abs(sum(los_days)) * 10 + (count(los_days))) // (2 * (count(los_days)))) AS DOUBLE) / 10 END AS avg_los, CASE WHEN (count(*)) > 0 THEN CAST(sign(count(*) FILTER (WHERE outcome = 'Expired')) * ((2 * abs(count(*) FILTER (WHERE outcome = 'Expired')) * 1000 + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 10 END AS mortality_pct
FROM fact GROUP BY diabetes, hypertension, cad, ckd ORDER BY mortality_pct DESC NULLS LAST, diabetes, hypertension, cad, ckd LIMIT 10
