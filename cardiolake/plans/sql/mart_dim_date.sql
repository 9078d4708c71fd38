-- mart_dim_date: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT date_id, year, month_num, month_name, quarter, season, day_name AS day_of_week, is_weekend FROM dates
