-- v_clinical_overview: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT f.sno, f.admission_date, f.discharge_date, f.admission_type, f.los_days, f.icu_days, f.outcome, f.diabetes, f.hypertension, f.cad, f.ckd, f.prior_cmp, f.smoking, f.alcohol, f.hb, f.tlc, f.ef, f.bnp, f.creatinine, f.raised_cardiac_enzymes, f.stemi, f.heart_failure, f.hfref, f.hfnef, f.cardiogenic_shock, f.shock, f.pulmonary_embolism, f.chest_infection, f.aki, f.af, f.risk_score, f.risk_category, p.age, p.age_group, p.gender, p.locality,
    d.day_name, d.month_name, d.month_num, d.year, d.quarter, d.fiscal_quarter, d.season, d.is_weekend
FROM fact f JOIN patient p ON f.mrd_no = p.mrd_no JOIN dates d ON f.admission_date = d.date_id
