-- pollution_correlation: monthly air quality against monthly STEMI admissions
, feed AS (
    SELECT measure, TRY_CAST(value AS DOUBLE) AS v,
           coalesce(try_strptime(trim(report_date), '%d/%m/%Y'), try_strptime(trim(report_date), '%m/%d/%Y'), try_strptime(trim(report_date), '%Y-%m-%d')) AS day
    FROM (UNPIVOT pollution_daily ON aqi, pm25_avg, pm10_avg, no2_avg, so2_avg, co_avg, ozone_avg INTO NAME measure VALUE value)
    WHERE regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
), level AS (
    SELECT measure, date_trunc('month', day) AS month, avg(v) AS level
    FROM (SELECT measure, day, avg(v) AS v FROM feed WHERE day IS NOT NULL GROUP BY ALL) GROUP BY ALL
), cases AS (
    SELECT date_trunc('month', admission_date) AS month, count(*) FILTER (WHERE stemi = 1) AS stemi, count(*) AS n
    FROM cleaned WHERE admission_date IS NOT NULL GROUP BY ALL
)
SELECT measure, count(*) AS months, corr(level, stemi) AS r_cases, corr(level, stemi / n) AS r_share
FROM level JOIN cases USING (month) GROUP BY measure
