-- target_correlation: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'ef' AS variable, r, coalesce(abs(r) > 0.15, false) AS notable FROM (SELECT CASE WHEN count(ef) >= 2 AND stddev_samp(CAST(ef AS DOUBLE)) > 0 AND stddev_samp(CASE WHEN ef IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END) > 0 THEN round(covar_samp(CAST(ef AS DOUBLE), CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END) / (stddev_samp(CAST(ef AS DOUBLE)) * stddev_samp(CASE WHEN ef IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END)), 3) END AS r FROM cleaned)
UNION ALL SELECT 'creatinine' AS variable, r, coalesce(abs(r) > 0.15, false) AS notable FROM (SELECT CASE WHEN count(creatinine) >= 2 AND stddev_samp(CAST(creatinine AS DOUBLE)) > 0 AND stddev_samp(CASE WHEN creatinine IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END) > 0 THEN round(covar_samp(CAST(creatinine AS DOUBLE), CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END) / (stddev_samp(CAST(creatinine AS DOUBLE)) * stddev_samp(CASE WHEN creatinine IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END)), 3) END AS r FROM cleaned)
UNION ALL SELECT 'age' AS variable, r, coalesce(abs(r) > 0.15, false) AS notable FROM (SELECT CASE WHEN count(age) >= 2 AND stddev_samp(CAST(age AS DOUBLE)) > 0 AND stddev_samp(CASE WHEN age IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END) > 0 THEN round(covar_samp(CAST(age AS DOUBLE), CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END) / (stddev_samp(CAST(age AS DOUBLE)) * stddev_samp(CASE WHEN age IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END)), 3) END AS r FROM cleaned)
UNION ALL SELECT 'los_days' AS variable, r, coalesce(abs(r) > 0.15, false) AS notable FROM (SELECT CASE WHEN count(los_days) >= 2 AND stddev_samp(CAST(los_days AS DOUBLE)) > 0 AND stddev_samp(CASE WHEN los_days IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END) > 0 THEN round(covar_samp(CAST(los_days AS DOUBLE), CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END) / (stddev_samp(CAST(los_days AS DOUBLE)) * stddev_samp(CASE WHEN los_days IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END)), 3) END AS r FROM cleaned)
UNION ALL SELECT 'risk_score' AS variable, r, coalesce(abs(r) > 0.15, false) AS notable FROM (SELECT CASE WHEN count(risk_score) >= 2 AND stddev_samp(CAST(risk_score AS DOUBLE)) > 0 AND stddev_samp(CASE WHEN risk_score IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END) > 0 THEN round(covar_samp(CAST(risk_score AS DOUBLE), CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END) / (stddev_samp(CAST(risk_score AS DOUBLE)) * stddev_samp(CASE WHEN risk_score IS NOT NULL THEN CASE WHEN outcome = 'Expired' THEN 1.0 ELSE 0.0 END END)), 3) END AS r FROM cleaned)
