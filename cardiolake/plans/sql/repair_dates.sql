-- repair_dates: expected result over the raw exports and the cleaned admissions
SELECT source_file, source_line, adm AS admission_date, admission_direct,
       CASE WHEN adm IS NOT NULL AND d_mf >= adm THEN d_mf ELSE d_df END AS discharge_date
FROM (WITH r_lines AS (SELECT DISTINCT source_file, source_line, doa, dod, month_year FROM admission_exports),
r_date_parts AS (
    SELECT *,
        nullif(regexp_extract(trim(doa), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 1), '') AS a1,
        nullif(regexp_extract(trim(doa), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 2), '') AS a2,
        nullif(regexp_extract(trim(doa), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 3), '') AS ay,
        TRY_CAST(nullif(regexp_extract(trim(doa), '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 0), '') AS DATE) AS a_iso,
        nullif(regexp_extract(trim(dod), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 1), '') AS d1,
        nullif(regexp_extract(trim(dod), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 2), '') AS d2,
        nullif(regexp_extract(trim(dod), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', 3), '') AS dy,
        TRY_CAST(nullif(regexp_extract(trim(dod), '^([0-9]{4})-([0-9]{2})-([0-9]{2})$', 0), '') AS DATE) AS d_iso,
        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                      lower(regexp_extract(trim(month_year), '^([A-Za-z]{3})-([0-9]{2})$', 1))) AS label_m,
        nullif(regexp_extract(trim(month_year), '^([A-Za-z]{3})-([0-9]{2})$', 2), '') AS label_y
    FROM r_lines
),
r_date_years AS (
    SELECT *,
        CASE WHEN length(ay) = 2 THEN CASE WHEN CAST(ay AS INT) < 69 THEN 2000 + CAST(ay AS INT) ELSE 1900 + CAST(ay AS INT) END
             ELSE CAST(ay AS INT) END AS ayear,
        CASE WHEN length(dy) = 2 THEN CASE WHEN CAST(dy AS INT) < 69 THEN 2000 + CAST(dy AS INT) ELSE 1900 + CAST(dy AS INT) END
             ELSE CAST(dy AS INT) END AS dyear,
        CASE WHEN label_y IS NULL OR label_m IS NULL THEN NULL
             ELSE TRY_CAST(printf('%04d-%02d-01', CASE WHEN CAST(label_y AS INT) < 69 THEN 2000 + CAST(label_y AS INT)
                                                       ELSE 1900 + CAST(label_y AS INT) END, label_m) AS DATE) END AS label_month
    FROM r_date_parts
),
r_date_readings AS (
    SELECT *,
        coalesce(a_iso, TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a1 AS INT), CAST(a2 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a2 AS INT), CAST(a1 AS INT)) AS DATE)) AS a_mf,
        coalesce(a_iso, TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a2 AS INT), CAST(a1 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a1 AS INT), CAST(a2 AS INT)) AS DATE)) AS a_df,
        coalesce(d_iso, TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d1 AS INT), CAST(d2 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d2 AS INT), CAST(d1 AS INT)) AS DATE)) AS d_mf,
        coalesce(d_iso, TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d2 AS INT), CAST(d1 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d1 AS INT), CAST(d2 AS INT)) AS DATE)) AS d_df
    FROM r_date_years
),
r_dated AS (
    SELECT *,
        coalesce(CAST(date_trunc('month', a_mf) AS DATE) = label_month, false) AS admission_direct,
        CASE WHEN coalesce(CAST(date_trunc('month', a_mf) AS DATE) = label_month, false) THEN a_mf ELSE a_df END AS adm
    FROM r_date_readings
)
SELECT * FROM r_dated)
