-- coerce_flags: expected result over the cleaned admissions and star (see cleaned_admissions.sql)
SELECT sno, smoking, alcohol, diabetes, hypertension, cad, prior_cmp, ckd, raised_cardiac_enzymes, severe_anaemia, anaemia, stable_angina, acs, stemi, atypical_chest_pain, heart_failure, hfref, hfnef, valvular, chb, sss, aki, cva_infract, cva_bleed, af, vt, psvt, congenital, uti, neuro_cardiogenic_syncope, orthostatic, infective_endocarditis, dvt, cardiogenic_shock, shock, pulmonary_embolism, chest_infection FROM cleaned
