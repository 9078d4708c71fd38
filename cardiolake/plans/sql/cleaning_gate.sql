-- cleaning_gate: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT 'row_count' AS rule, count(*) = (SELECT count(DISTINCT sno_key) FROM kept) AS passed, CAST(count(*) AS VARCHAR) AS observed, CAST((SELECT count(DISTINCT sno_key) FROM kept) AS VARCHAR) AS expected FROM cleaned
UNION ALL SELECT 'outcome_counts', o = e, o, e FROM (SELECT concat_ws('/', count(*) FILTER (WHERE outcome = 'Discharged'), count(*) FILTER (WHERE outcome = 'Expired'), count(*) FILTER (WHERE outcome = 'DAMA')) AS o FROM cleaned), (SELECT concat_ws('/', count(*) FILTER (WHERE upper(trim(outcome)) = 'DISCHARGE'), count(*) FILTER (WHERE upper(trim(outcome)) = 'EXPIRY'), count(*) FILTER (WHERE upper(trim(outcome)) = 'DAMA')) AS e FROM kept)
UNION ALL SELECT 'no_nulls_outcome', o = e, CAST(o AS VARCHAR), CAST(e AS VARCHAR) FROM (SELECT count(*) FILTER (WHERE outcome IS NULL) AS o FROM cleaned), (SELECT count(*) FILTER (WHERE NOT coalesce(upper(trim(outcome)) IN ('DISCHARGE','EXPIRY','DAMA'), false)) AS e FROM kept)
UNION ALL SELECT 'no_nulls_locality', o = e, CAST(o AS VARCHAR), CAST(e AS VARCHAR) FROM (SELECT count(*) FILTER (WHERE locality IS NULL) AS o FROM cleaned), (SELECT count(*) FILTER (WHERE NOT coalesce(upper(trim(rural)) IN ('R','U'), false)) AS e FROM kept)
UNION ALL SELECT 'no_nulls_admission_type', o = e, CAST(o AS VARCHAR), CAST(e AS VARCHAR) FROM (SELECT count(*) FILTER (WHERE admission_type IS NULL) AS o FROM cleaned), (SELECT count(*) FILTER (WHERE NOT coalesce(upper(trim(type_of_admission_emergency_opd)) IN ('E','O'), false)) AS e FROM kept)
UNION ALL SELECT 'no_nulls_gender', o = e, CAST(o AS VARCHAR), CAST(e AS VARCHAR) FROM (SELECT count(*) FILTER (WHERE gender IS NULL) AS o FROM cleaned), (SELECT count(*) FILTER (WHERE NOT coalesce(upper(trim(gender)) IN ('M','F'), false)) AS e FROM kept)
UNION ALL SELECT 'no_nulls_age', o = e, CAST(o AS VARCHAR), CAST(e AS VARCHAR) FROM (SELECT count(*) FILTER (WHERE age IS NULL) AS o FROM cleaned), (SELECT count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(age), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'), false)) AS e FROM kept)
UNION ALL SELECT 'no_nulls_los_days', o = e, CAST(o AS VARCHAR), CAST(e AS VARCHAR) FROM (SELECT count(*) FILTER (WHERE los_days IS NULL) AS o FROM cleaned), (SELECT count(*) FILTER (WHERE NOT coalesce(regexp_matches(trim(duration_of_stay), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$'), false)) AS e FROM kept)
UNION ALL SELECT 'score_range', count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 6, false)) = 0, CAST(count(*) FILTER (WHERE NOT coalesce(risk_score BETWEEN 0 AND 6, false)) AS VARCHAR), '0' FROM cleaned
UNION ALL SELECT 'no_raw_codes', count(*) FILTER (WHERE locality IN ('R','U','E','O','DISCHARGE','EXPIRY') OR admission_type IN ('R','U','E','O','DISCHARGE','EXPIRY') OR outcome IN ('R','U','E','O','DISCHARGE','EXPIRY')) = 0, CAST(count(*) FILTER (WHERE locality IN ('R','U','E','O','DISCHARGE','EXPIRY') OR admission_type IN ('R','U','E','O','DISCHARGE','EXPIRY') OR outcome IN ('R','U','E','O','DISCHARGE','EXPIRY')) AS VARCHAR), '0' FROM cleaned
