-- The cleaned admissions and both star schemas, stated in SQL for DuckDB.
-- One export line per serial number (latest export, then greatest file, then line),
-- dates resolved against the month label, codes decoded, numbers read, labs imputed
-- with exact medians, then age group, season, risk score and tier derived.
kept AS (
    SELECT *, TRY_CAST(trim(sno) AS BIGINT) AS sno_key
    FROM admission_exports
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(sno) AS BIGINT)
                               ORDER BY exported_at DESC, source_file DESC, source_line DESC) = 1
),
date_parts AS (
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
    FROM kept
),
date_years AS (
    SELECT *,
        CASE WHEN length(ay) = 2 THEN CASE WHEN CAST(ay AS INT) < 69 THEN 2000 + CAST(ay AS INT) ELSE 1900 + CAST(ay AS INT) END
             ELSE CAST(ay AS INT) END AS ayear,
        CASE WHEN length(dy) = 2 THEN CASE WHEN CAST(dy AS INT) < 69 THEN 2000 + CAST(dy AS INT) ELSE 1900 + CAST(dy AS INT) END
             ELSE CAST(dy AS INT) END AS dyear,
        CASE WHEN label_y IS NULL OR label_m IS NULL THEN NULL
             ELSE TRY_CAST(printf('%04d-%02d-01', CASE WHEN CAST(label_y AS INT) < 69 THEN 2000 + CAST(label_y AS INT)
                                                       ELSE 1900 + CAST(label_y AS INT) END, label_m) AS DATE) END AS label_month
    FROM date_parts
),
date_readings AS (
    SELECT *,
        coalesce(a_iso, TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a1 AS INT), CAST(a2 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a2 AS INT), CAST(a1 AS INT)) AS DATE)) AS a_mf,
        coalesce(a_iso, TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a2 AS INT), CAST(a1 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', ayear, CAST(a1 AS INT), CAST(a2 AS INT)) AS DATE)) AS a_df,
        coalesce(d_iso, TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d1 AS INT), CAST(d2 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d2 AS INT), CAST(d1 AS INT)) AS DATE)) AS d_mf,
        coalesce(d_iso, TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d2 AS INT), CAST(d1 AS INT)) AS DATE),
                 TRY_CAST(printf('%04d-%02d-%02d', dyear, CAST(d1 AS INT), CAST(d2 AS INT)) AS DATE)) AS d_df
    FROM date_years
),
dated AS (
    SELECT *,
        coalesce(CAST(date_trunc('month', a_mf) AS DATE) = label_month, false) AS admission_direct,
        CASE WHEN coalesce(CAST(date_trunc('month', a_mf) AS DATE) = label_month, false) THEN a_mf ELSE a_df END AS adm
    FROM date_readings
),
typed AS (
    SELECT
        sno_key AS sno,
        CASE WHEN upper(trim(mrd_no)) IN ('', 'NA', 'N/A', 'NULL', 'NAN') THEN NULL ELSE trim(mrd_no) END AS mrd_no,
        adm AS admission_date,
        CASE WHEN adm IS NOT NULL AND d_mf >= adm THEN d_mf ELSE d_df END AS discharge_date,
        TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(age) AS DOUBLE) END) AS INTEGER) AS age,
        CASE upper(trim(gender)) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender,
        CASE upper(trim(rural)) WHEN 'R' THEN 'Rural' WHEN 'U' THEN 'Urban' END AS locality,
        CASE upper(trim(type_of_admission_emergency_opd)) WHEN 'E' THEN 'Emergency' WHEN 'O' THEN 'OPD' END AS admission_type,
        CASE WHEN upper(trim(month_year)) IN ('', 'NA', 'N/A', 'NULL', 'NAN') THEN NULL ELSE trim(month_year) END AS month_year,
        TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(duration_of_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_stay) AS DOUBLE) END) AS INTEGER) AS los_days,
        TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(duration_of_intensive_unit_stay), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(duration_of_intensive_unit_stay) AS DOUBLE) END) AS INTEGER) AS icu_days,
        CASE upper(trim(outcome)) WHEN 'DISCHARGE' THEN 'Discharged' WHEN 'EXPIRY' THEN 'Expired' WHEN 'DAMA' THEN 'DAMA' END AS outcome,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(smoking), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(smoking) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS smoking,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(alcohol), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(alcohol) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS alcohol,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(dm), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(dm) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS diabetes,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(htn), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(htn) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS hypertension,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(cad), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(cad) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS cad,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(prior_cmp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(prior_cmp) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS prior_cmp,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(ckd), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(ckd) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS ckd,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(raised_cardiac_enzymes), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(raised_cardiac_enzymes) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS raised_cardiac_enzymes,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(severe_anaemia), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(severe_anaemia) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS severe_anaemia,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(anaemia), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(anaemia) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS anaemia,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(stable_angina), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(stable_angina) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS stable_angina,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(acs), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(acs) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS acs,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(stemi), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(stemi) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS stemi,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(atypical_chest_pain), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(atypical_chest_pain) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS atypical_chest_pain,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(heart_failure), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(heart_failure) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS heart_failure,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(hfref), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(hfref) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS hfref,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(hfnef), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(hfnef) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS hfnef,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(valvular), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(valvular) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS valvular,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(chb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(chb) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS chb,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(sss), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(sss) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS sss,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(aki), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(aki) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS aki,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(cva_infract), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(cva_infract) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS cva_infract,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(cva_bleed), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(cva_bleed) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS cva_bleed,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(af), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(af) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS af,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(vt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(vt) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS vt,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(psvt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(psvt) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS psvt,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(congenital), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(congenital) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS congenital,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(uti), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(uti) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS uti,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(neuro_cardiogenic_syncope), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(neuro_cardiogenic_syncope) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS neuro_cardiogenic_syncope,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(orthostatic), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(orthostatic) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS orthostatic,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(infective_endocarditis), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(infective_endocarditis) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS infective_endocarditis,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(dvt), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(dvt) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS dvt,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(cardiogenic_shock), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(cardiogenic_shock) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS cardiogenic_shock,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(shock), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(shock) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS shock,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(pulmonary_embolism), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(pulmonary_embolism) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS pulmonary_embolism,
        CASE WHEN coalesce(CASE WHEN regexp_full_match(trim(chest_infection), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(chest_infection) AS DOUBLE) END >= 1, false) THEN 1 ELSE 0 END AS chest_infection,
        CASE WHEN regexp_full_match(trim(hb), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(hb) AS DOUBLE) END AS hb,
        CASE WHEN regexp_full_match(trim(tlc), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(tlc) AS DOUBLE) END AS tlc,
        CASE WHEN regexp_full_match(trim(platelets), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(platelets) AS DOUBLE) END AS platelets,
        CASE WHEN regexp_full_match(trim(glucose), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(glucose) AS DOUBLE) END AS glucose,
        CASE WHEN regexp_full_match(trim(urea), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(urea) AS DOUBLE) END AS urea,
        CASE WHEN regexp_full_match(trim(creatinine), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(creatinine) AS DOUBLE) END AS creatinine,
        CASE WHEN regexp_full_match(trim(bnp), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(bnp) AS DOUBLE) END AS bnp,
        CASE WHEN regexp_full_match(trim(ef), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(ef) AS DOUBLE) END AS ef
    FROM dated
),
lab_medians AS (
    SELECT median(hb) AS hb, median(tlc) AS tlc, median(platelets) AS platelets, median(glucose) AS glucose,
           median(urea) AS urea, median(creatinine) AS creatinine, median(bnp) AS bnp, median(ef) AS ef
    FROM typed
),
imputed AS (
    SELECT t.* REPLACE (coalesce(t.hb, m.hb) AS hb, coalesce(t.tlc, m.tlc) AS tlc,
                        coalesce(t.platelets, m.platelets) AS platelets, coalesce(t.glucose, m.glucose) AS glucose,
                        coalesce(t.urea, m.urea) AS urea, coalesce(t.creatinine, m.creatinine) AS creatinine,
                        coalesce(t.bnp, m.bnp) AS bnp, coalesce(t.ef, m.ef) AS ef)
    FROM typed t, lab_medians m
),
scored AS (
    SELECT *,
        CASE WHEN age BETWEEN 1 AND 39 THEN 'Under 40' WHEN age BETWEEN 40 AND 60 THEN '40-60'
             WHEN age BETWEEN 61 AND 80 THEN '61-80' WHEN age BETWEEN 81 AND 200 THEN 'Over 80' END AS age_group,
        CASE WHEN month(admission_date) IN (3, 4, 5) THEN 'Summer' WHEN month(admission_date) IN (6, 7, 8, 9) THEN 'Monsoon'
             WHEN month(admission_date) IN (10, 11) THEN 'Post-Monsoon' WHEN month(admission_date) IN (12, 1, 2) THEN 'Winter' END AS season,
        CAST((diabetes = 1)::INT + (hypertension = 1)::INT + (cad = 1)::INT + (ckd = 1)::INT
             + coalesce(ef < 40, false)::INT + coalesce(creatinine > 1.5, false)::INT AS INTEGER) AS risk_score
    FROM imputed
),
cleaned AS (
    SELECT * EXCLUDE (risk_score), risk_score,
        CASE WHEN risk_score = 0 THEN 'Low Risk' WHEN risk_score BETWEEN 1 AND 2 THEN 'Moderate Risk'
             WHEN risk_score BETWEEN 3 AND 4 THEN 'High Risk' WHEN risk_score BETWEEN 5 AND 6 THEN 'Critical Risk' END AS risk_category
    FROM scored
),
fact AS (
    SELECT sno, mrd_no, admission_date, discharge_date, admission_type, los_days, icu_days, outcome,
           smoking = 1 AS smoking, alcohol = 1 AS alcohol, diabetes = 1 AS diabetes, hypertension = 1 AS hypertension,
           cad = 1 AS cad, prior_cmp = 1 AS prior_cmp, ckd = 1 AS ckd,
           CAST(hb AS DECIMAL(6,2)) AS hb, CAST(tlc AS DECIMAL(10,2)) AS tlc, CAST(platelets AS DECIMAL(10,2)) AS platelets,
           CAST(glucose AS DECIMAL(8,2)) AS glucose, CAST(urea AS DECIMAL(8,2)) AS urea,
           CAST(creatinine AS DECIMAL(6,2)) AS creatinine, CAST(bnp AS DECIMAL(10,2)) AS bnp,
           raised_cardiac_enzymes = 1 AS raised_cardiac_enzymes, CAST(ef AS DECIMAL(6,2)) AS ef,
           severe_anaemia = 1 AS severe_anaemia,
           anaemia = 1 AS anaemia,
           stable_angina = 1 AS stable_angina,
           acs = 1 AS acs,
           stemi = 1 AS stemi,
           atypical_chest_pain = 1 AS atypical_chest_pain,
           heart_failure = 1 AS heart_failure,
           hfref = 1 AS hfref,
           hfnef = 1 AS hfnef,
           valvular = 1 AS valvular,
           chb = 1 AS chb,
           sss = 1 AS sss,
           aki = 1 AS aki,
           cva_infract = 1 AS cva_infract,
           cva_bleed = 1 AS cva_bleed,
           af = 1 AS af,
           vt = 1 AS vt,
           psvt = 1 AS psvt,
           congenital = 1 AS congenital,
           uti = 1 AS uti,
           neuro_cardiogenic_syncope = 1 AS neuro_cardiogenic_syncope,
           orthostatic = 1 AS orthostatic,
           infective_endocarditis = 1 AS infective_endocarditis,
           dvt = 1 AS dvt,
           cardiogenic_shock = 1 AS cardiogenic_shock,
           shock = 1 AS shock,
           pulmonary_embolism = 1 AS pulmonary_embolism,
           chest_infection = 1 AS chest_infection,
           risk_score, risk_category
    FROM cleaned
),
patient AS (
    SELECT mrd_no, age, age_group, gender, locality FROM cleaned WHERE mrd_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mrd_no ORDER BY sno) = 1
),
dates AS (
    SELECT date_id, dayname(date_id) AS day_name, monthname(date_id) AS month_name,
           CAST(month(date_id) AS INTEGER) AS month_num, CAST(year(date_id) AS INTEGER) AS year,
           'Q' || quarter(date_id) AS quarter,
           'Q' || CASE WHEN month(date_id) BETWEEN 4 AND 6 THEN 1 WHEN month(date_id) BETWEEN 7 AND 9 THEN 2
                       WHEN month(date_id) BETWEEN 10 AND 12 THEN 3 ELSE 4 END AS fiscal_quarter,
           CASE WHEN month(date_id) IN (3, 4, 5) THEN 'Summer' WHEN month(date_id) IN (6, 7, 8, 9) THEN 'Monsoon'
                WHEN month(date_id) IN (10, 11) THEN 'Post-Monsoon' ELSE 'Winter' END AS season,
           isodow(date_id) >= 6 AS is_weekend
    FROM (SELECT DISTINCT admission_date AS date_id FROM cleaned WHERE admission_date IS NOT NULL)
),
stg AS (
    SELECT sno, mrd_no, admission_date, discharge_date, age, age_group, gender, locality, admission_type, outcome,
           CASE WHEN outcome = 'Expired' THEN 1 ELSE 0 END AS is_expired,
           CASE WHEN outcome = 'DAMA' THEN 1 ELSE 0 END AS is_dama,
           los_days, icu_days, diabetes, hypertension, cad, ckd, stemi, heart_failure, cardiogenic_shock,
           ef, creatinine, risk_score, risk_category
    FROM cleaned
),
m_patient AS (
    SELECT mrd_no, age, gender, locality, age_group FROM stg WHERE mrd_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mrd_no ORDER BY admission_date DESC NULLS FIRST, sno DESC) = 1
),
m_fact AS (
    SELECT sno AS fact_admission_id, mrd_no, admission_date, discharge_date, admission_type, outcome, is_expired,
           is_dama, los_days, icu_days, diabetes, hypertension, cad, ckd, stemi, heart_failure, cardiogenic_shock,
           ef, creatinine, risk_score, risk_category
    FROM stg
)
