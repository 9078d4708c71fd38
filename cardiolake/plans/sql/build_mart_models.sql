-- build_mart_models: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'stg_admissions' AS model, 'view' AS materialization, (SELECT count(*) FROM stg) AS rows
UNION ALL SELECT 'mart_dim_patient_latest', 'table', (SELECT count(*) FROM m_patient)
UNION ALL SELECT 'mart_dim_date', 'table', (SELECT count(*) FROM dates)
UNION ALL SELECT 'mart_fact_admissions', 'table', (SELECT count(*) FROM m_fact)
UNION ALL SELECT 'mart_mortality_by_condition', 'table', (SELECT CAST((CASE WHEN count(*) FILTER (WHERE cardiogenic_shock = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE stemi = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE ckd = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE heart_failure = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE diabetes = 1) > 0 THEN 1 ELSE 0 END) + (CASE WHEN count(*) FILTER (WHERE hypertension = 1) > 0 THEN 1 ELSE 0 END) AS BIGINT) FROM m_fact)
UNION ALL SELECT 'mart_rural_urban', 'table', (SELECT count(*) FROM (SELECT p.locality FROM m_fact f JOIN m_patient p ON f.mrd_no = p.mrd_no GROUP BY p.locality))
