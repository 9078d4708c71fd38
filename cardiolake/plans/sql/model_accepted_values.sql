-- model_accepted_values: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'stg_admissions' AS model, 'outcome' AS column_name, CAST(outcome AS VARCHAR) AS value, count(*) AS rows FROM stg WHERE outcome IS NOT NULL AND outcome NOT IN ('Discharged', 'Expired', 'DAMA') GROUP BY outcome UNION ALL SELECT 'mart_fact_admissions' AS model, 'outcome' AS column_name, CAST(outcome AS VARCHAR) AS value, count(*) AS rows FROM m_fact WHERE outcome IS NOT NULL AND outcome NOT IN ('Discharged', 'Expired', 'DAMA') GROUP BY outcome UNION ALL SELECT 'mart_dim_patient_latest' AS model, 'locality' AS column_name, CAST(locality AS VARCHAR) AS value, count(*) AS rows FROM m_patient WHERE locality IS NOT NULL AND locality NOT IN ('Rural', 'Urban') GROUP BY locality
