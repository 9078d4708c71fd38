-- dim_date: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT * FROM dates
