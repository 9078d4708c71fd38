-- mart_model_tests: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'not_null:' || model || '.' || column_name AS test, failures, failures = 0 AS passed FROM (SELECT 'stg_admissions' AS model, 'sno' AS column_name, count(*) FILTER (WHERE sno IS NULL) AS failures, count(*) FILTER (WHERE sno IS NULL) = 0 AS passed FROM stg UNION ALL SELECT 'stg_admissions' AS model, 'mrd_no' AS column_name, count(*) FILTER (WHERE mrd_no IS NULL) AS failures, count(*) FILTER (WHERE mrd_no IS NULL) = 0 AS passed FROM stg UNION ALL SELECT 'stg_admissions' AS model, 'outcome' AS column_name, count(*) FILTER (WHERE outcome IS NULL) AS failures, count(*) FILTER (WHERE outcome IS NULL) = 0 AS passed FROM stg UNION ALL SELECT 'mart_fact_admissions' AS model, 'fact_admission_id' AS column_name, count(*) FILTER (WHERE fact_admission_id IS NULL) AS failures, count(*) FILTER (WHERE fact_admission_id IS NULL) = 0 AS passed FROM m_fact UNION ALL SELECT 'mart_fact_admissions' AS model, 'mrd_no' AS column_name, count(*) FILTER (WHERE mrd_no IS NULL) AS failures, count(*) FILTER (WHERE mrd_no IS NULL) = 0 AS passed FROM m_fact UNION ALL SELECT 'mart_fact_admissions' AS model, 'outcome' AS column_name, count(*) FILTER (WHERE outcome IS NULL) AS failures, count(*) FILTER (WHERE outcome IS NULL) = 0 AS passed FROM m_fact UNION ALL SELECT 'mart_dim_patient_latest' AS model, 'mrd_no' AS column_name, count(*) FILTER (WHERE mrd_no IS NULL) AS failures, count(*) FILTER (WHERE mrd_no IS NULL) = 0 AS passed FROM m_patient UNION ALL SELECT 'mart_dim_date' AS model, 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL) AS failures, count(*) FILTER (WHERE date_id IS NULL) = 0 AS passed FROM dates)
UNION ALL SELECT 'accepted_values:' || m || '.' || c, f, f = 0 FROM (
    SELECT 'stg_admissions' AS m, 'outcome' AS c, count(DISTINCT outcome) FILTER (WHERE outcome NOT IN ('Discharged', 'Expired', 'DAMA')) AS f FROM stg
    UNION ALL SELECT 'mart_fact_admissions', 'outcome', count(DISTINCT outcome) FILTER (WHERE outcome NOT IN ('Discharged', 'Expired', 'DAMA')) FROM m_fact
    UNION ALL SELECT 'mart_dim_patient_latest', 'locality', count(DISTINCT locality) FILTER (WHERE locality NOT IN ('Rural', 'Urban')) FROM m_patient)
UNION ALL SELECT 'unique:mart_dim_patient_latest.mrd_no', count(*), count(*) = 0 FROM (SELECT mrd_no FROM m_patient WHERE mrd_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'unique:mart_dim_date.date_id', count(*), count(*) = 0 FROM (SELECT date_id FROM dates GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'relationships:mart_fact_admissions.mrd_no', count(*), count(*) = 0
    FROM (SELECT DISTINCT mrd_no FROM m_fact f WHERE mrd_no IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_patient p WHERE p.mrd_no = f.mrd_no))
UNION ALL SELECT 'mortality_bounds', count(*), count(*) = 0
    FROM (SELECT sum(is_expired) * 100.0 / count(*) AS r FROM m_fact) WHERE r < 6.5 OR r > 7.5
