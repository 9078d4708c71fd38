-- sql_report_run: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'scorecard' AS report, CAST(1 AS INTEGER) AS position, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'locality_outcomes' AS report, CAST(2 AS INTEGER) AS position, (SELECT count(*) FROM (SELECT p.locality FROM fact f JOIN patient p ON f.mrd_no = p.mrd_no GROUP BY 1)) AS rows
UNION ALL SELECT 'age_group_mortality' AS report, CAST(3 AS INTEGER) AS position, (SELECT count(*) FROM (SELECT p.age_group FROM fact f JOIN patient p ON f.mrd_no = p.mrd_no GROUP BY 1)) AS rows
UNION ALL SELECT 'seasonal_patterns' AS report, CAST(4 AS INTEGER) AS position, (SELECT count(*) FROM (SELECT d.season, d.month_name, d.month_num FROM fact f JOIN dates d ON f.admission_date = d.date_id GROUP BY 1, 2, 3)) AS rows
UNION ALL SELECT 'comorbidity_top' AS report, CAST(5 AS INTEGER) AS position, least(10, (SELECT count(*) FROM (SELECT diabetes, hypertension, cad, ckd FROM fact GROUP BY 1, 2, 3, 4))) AS rows
UNION ALL SELECT 'risk_band_validation' AS report, CAST(6 AS INTEGER) AS position, (SELECT count(*) FROM (SELECT CASE WHEN risk_score >= 5 THEN 'Critical Risk' WHEN risk_score >= 3 THEN 'High Risk' WHEN risk_score >= 1 THEN 'Moderate Risk' ELSE 'Low Risk' END FROM fact f JOIN patient p ON f.mrd_no = p.mrd_no GROUP BY 1)) AS rows
UNION ALL SELECT 'year_over_year' AS report, CAST(7 AS INTEGER) AS position, (SELECT count(*) FROM (SELECT d.year, d.month_num FROM fact f JOIN dates d ON f.admission_date = d.date_id GROUP BY 1, 2)) AS rows
UNION ALL SELECT 'ef_strata' AS report, CAST(8 AS INTEGER) AS position, (SELECT count(*) FROM (SELECT CASE WHEN ef IS NULL THEN 5 WHEN ef >= 55 THEN 1 WHEN ef >= 40 THEN 2 WHEN ef >= 30 THEN 3 ELSE 4 END FROM fact GROUP BY 1)) AS rows
UNION ALL SELECT 'stemi_cohorts' AS report, CAST(9 AS INTEGER) AS position, (SELECT count(*) FROM (SELECT p.locality, p.age_group FROM fact f JOIN patient p ON f.mrd_no = p.mrd_no WHERE f.stemi GROUP BY 1, 2)) AS rows
UNION ALL SELECT 'los_percentiles' AS report, CAST(10 AS INTEGER) AS position, CAST(1 AS BIGINT) AS rows
