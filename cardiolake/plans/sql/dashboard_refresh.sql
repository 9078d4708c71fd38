-- dashboard_refresh: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'headline_kpis' AS measure, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'cohort_kpis', 6
UNION ALL SELECT 'monthly_trend', (SELECT count(*) FROM (SELECT year(admission_date), month(admission_date) FROM cleaned WHERE admission_date IS NOT NULL GROUP BY 1, 2))
UNION ALL SELECT 'month_over_month', (SELECT count(*) FROM (SELECT year(admission_date), month(admission_date) FROM cleaned WHERE admission_date IS NOT NULL GROUP BY 1, 2))
UNION ALL SELECT 'outcomes_by_age', (SELECT count(*) FROM (SELECT age_group FROM cleaned GROUP BY age_group))
UNION ALL SELECT 'route_share', (SELECT count(*) FROM (SELECT admission_type FROM cleaned WHERE admission_type IS NOT NULL GROUP BY 1))
UNION ALL SELECT 'mortality_by_risk', (SELECT count(*) FROM (SELECT risk_category FROM cleaned GROUP BY 1)) + (SELECT count(*) FROM (SELECT risk_score FROM cleaned GROUP BY 1))
UNION ALL SELECT 'locality_cards', (SELECT count(*) FROM (SELECT locality FROM cleaned GROUP BY 1))
UNION ALL SELECT 'mortality_vs_cohort', (SELECT count(*) FROM (SELECT locality FROM cleaned GROUP BY 1))
UNION ALL SELECT 'condition_dense_rank', (SELECT CAST((CASE WHEN count(*) FILTER (WHERE cardiogenic_shock = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE stemi = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE ckd = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE heart_failure = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE diabetes = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE hypertension = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE aki = 1) > 0 THEN 1 ELSE 0 END) AS BIGINT) FROM cleaned)
UNION ALL SELECT 'condition_profile', (SELECT CAST((CASE WHEN count(*) FILTER (WHERE cardiogenic_shock = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE stemi = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE ckd = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE heart_failure = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE diabetes = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE hypertension = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE aki = 1) > 0 THEN 1 ELSE 0 END) AS BIGINT) FROM cleaned)
