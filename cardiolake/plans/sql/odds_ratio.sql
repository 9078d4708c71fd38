-- odds_ratio: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT *, CASE WHEN emergency_survivors > 0 AND opd_survivors > 0 AND opd_deaths > 0
    THEN (emergency_deaths * 1.0 / emergency_survivors) / (opd_deaths * 1.0 / opd_survivors) END AS odds_ratio
FROM (SELECT count(*) FILTER (WHERE admission_type = 'Emergency' AND outcome = 'Expired') AS emergency_deaths,
             count(*) FILTER (WHERE admission_type = 'Emergency' AND NOT coalesce(outcome = 'Expired', false)) AS emergency_survivors,
             count(*) FILTER (WHERE admission_type = 'OPD' AND outcome = 'Expired') AS opd_deaths,
             count(*) FILTER (WHERE admission_type = 'OPD' AND NOT coalesce(outcome = 'Expired', false)) AS opd_survivors FROM cleaned)
