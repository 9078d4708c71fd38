-- derive_risk: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT sno, age_group, season, risk_score, risk_category FROM cleaned
