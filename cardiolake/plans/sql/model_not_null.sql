-- model_not_null: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'stg_admissions' AS model, 'sno' AS column_name, count(*) FILTER (WHERE sno IS NULL) AS failures, count(*) FILTER (WHERE sno IS NULL) = 0 AS passed FROM stg UNION ALL SELECT 'stg_admissions' AS model, 'mrd_no' AS column_name, count(*) FILTER (WHERE mrd_no IS NULL) AS failures, count(*) FILTER (WHERE mrd_no IS NULL) = 0 AS passed FROM stg UNION ALL SELECT 'stg_admissions' AS model, 'outcome' AS column_name, count(*) FILTER (WHERE outcome IS NULL) AS failures, count(*) FILTER (WHERE outcome IS NULL) = 0 AS passed FROM stg UNION ALL SELECT 'mart_fact_admissions' AS model, 'fact_admission_id' AS column_name, count(*) FILTER (WHERE fact_admission_id IS NULL) AS failures, count(*) FILTER (WHERE fact_admission_id IS NULL) = 0 AS passed FROM m_fact UNION ALL SELECT 'mart_fact_admissions' AS model, 'mrd_no' AS column_name, count(*) FILTER (WHERE mrd_no IS NULL) AS failures, count(*) FILTER (WHERE mrd_no IS NULL) = 0 AS passed FROM m_fact UNION ALL SELECT 'mart_fact_admissions' AS model, 'outcome' AS column_name, count(*) FILTER (WHERE outcome IS NULL) AS failures, count(*) FILTER (WHERE outcome IS NULL) = 0 AS passed FROM m_fact UNION ALL SELECT 'mart_dim_patient_latest' AS model, 'mrd_no' AS column_name, count(*) FILTER (WHERE mrd_no IS NULL) AS failures, count(*) FILTER (WHERE mrd_no IS NULL) = 0 AS passed FROM m_patient UNION ALL SELECT 'mart_dim_date' AS model, 'date_id' AS column_name, count(*) FILTER (WHERE date_id IS NULL) AS failures, count(*) FILTER (WHERE date_id IS NULL) = 0 AS passed FROM dates
