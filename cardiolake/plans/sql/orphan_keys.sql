-- orphan_keys: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT orphan_patients, orphan_dates, orphan_patients = 0 AND orphan_dates = 0 AS passed FROM (SELECT (SELECT count(*) FROM fact f WHERE f.mrd_no IS NULL OR NOT EXISTS (SELECT 1 FROM patient p WHERE p.mrd_no = f.mrd_no)) AS orphan_patients,
    (SELECT count(*) FROM fact f WHERE f.admission_date IS NULL OR NOT EXISTS (SELECT 1 FROM dates d WHERE d.date_id = f.admission_date)) AS orphan_dates,
    )
