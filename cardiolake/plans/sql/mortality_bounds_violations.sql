-- mortality_bounds_violations: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT * FROM (SELECT sum(is_expired) * 100.0 / count(*) AS mortality_pct FROM m_fact) WHERE mortality_pct < 6.5 OR mortality_pct > 7.5
