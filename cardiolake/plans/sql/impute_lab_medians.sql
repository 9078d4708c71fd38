-- impute_lab_medians: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT sno, hb, tlc, platelets, glucose, urea, creatinine, bnp, ef FROM cleaned
