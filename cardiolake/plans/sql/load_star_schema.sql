-- load_star_schema: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'dim_patient_first' AS table_name, (SELECT count(*) FROM patient) AS rows, CAST(NULL AS BIGINT) AS discharged, CAST(NULL AS BIGINT) AS expired, CAST(NULL AS BIGINT) AS dama, CAST(NULL AS BIGINT) AS orphan_patients, CAST(NULL AS BIGINT) AS orphan_dates
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dates), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
UNION ALL SELECT 'fact_admissions', count(*), count(*) FILTER (WHERE outcome = 'Discharged'), count(*) FILTER (WHERE outcome = 'Expired'),
    count(*) FILTER (WHERE outcome = 'DAMA'),
    count(*) FILTER (WHERE mrd_no IS NULL OR mrd_no NOT IN (SELECT mrd_no FROM patient)),
    count(*) FILTER (WHERE admission_date IS NULL OR admission_date NOT IN (SELECT date_id FROM dates))
FROM fact
