-- bed_census: every day joined with the stays that include it
SELECT CAST(d.day AS DATE) AS day, count(s.a) AS occupied, count(s.a) FILTER (WHERE s.admission_type = 'Emergency') AS emergency_occupied,
       count(s.a) FILTER (WHERE s.a = d.day) AS arrivals, count(s.a) FILTER (WHERE s.z = d.day) AS departures
FROM generate_series(DATE '2017-04-01', DATE '2019-03-31', INTERVAL 1 DAY) AS d(day)
LEFT JOIN (SELECT admission_date AS a, admission_date + CAST(least(los_days, 100000) AS INTEGER) - 1 AS z, admission_type
           FROM cleaned WHERE admission_date IS NOT NULL AND los_days >= 1) s ON d.day BETWEEN s.a AND s.z
GROUP BY 1
