-- model_unique: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'mart_dim_patient_latest' AS model, mrd_no AS value, count(*) AS occurrences FROM m_patient WHERE mrd_no IS NOT NULL GROUP BY mrd_no HAVING count(*) > 1
UNION ALL SELECT 'mart_dim_date', CAST(date_id AS VARCHAR), count(*) FROM dates GROUP BY date_id HAVING count(*) > 1
