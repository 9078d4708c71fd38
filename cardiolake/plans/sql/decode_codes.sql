-- decode_codes: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT sno, locality, admission_type, outcome, gender FROM cleaned
