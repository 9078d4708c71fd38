-- dim_patient_first: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT mrd_no, age, age_group, gender, locality FROM patient
