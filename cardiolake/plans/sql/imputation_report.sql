-- imputation_report: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'hb' AS lab, (SELECT hb FROM lab_medians) AS median_used, count(*) FILTER (WHERE hb IS NULL) AS cells_filled FROM typed UNION ALL SELECT 'tlc' AS lab, (SELECT tlc FROM lab_medians) AS median_used, count(*) FILTER (WHERE tlc IS NULL) AS cells_filled FROM typed UNION ALL SELECT 'platelets' AS lab, (SELECT platelets FROM lab_medians) AS median_used, count(*) FILTER (WHERE platelets IS NULL) AS cells_filled FROM typed UNION ALL SELECT 'glucose' AS lab, (SELECT glucose FROM lab_medians) AS median_used, count(*) FILTER (WHERE glucose IS NULL) AS cells_filled FROM typed UNION ALL SELECT 'urea' AS lab, (SELECT urea FROM lab_medians) AS median_used, count(*) FILTER (WHERE urea IS NULL) AS cells_filled FROM typed UNION ALL SELECT 'creatinine' AS lab, (SELECT creatinine FROM lab_medians) AS median_used, count(*) FILTER (WHERE creatinine IS NULL) AS cells_filled FROM typed UNION ALL SELECT 'bnp' AS lab, (SELECT bnp FROM lab_medians) AS median_used, count(*) FILTER (WHERE bnp IS NULL) AS cells_filled FROM typed UNION ALL SELECT 'ef' AS lab, (SELECT ef FROM lab_medians) AS median_used, count(*) FILTER (WHERE ef IS NULL) AS cells_filled FROM typed
