-- warehouse_catalog: columns and types of the star beside the glossary's descriptions
SELECT table_name, column_name, position, data_type, description
FROM (
    SELECT table_name, split_part(c, ' ', 1) AS column_name, CAST(position AS INTEGER) AS position, split_part(c, ' ', 2) AS data_type
    FROM (
        SELECT table_name, unnest(string_split(listed, ', ')) AS c, generate_subscripts(string_split(listed, ', '), 1) AS position
        FROM (VALUES
            ('dim_patient_first', 'mrd_no string, age int, age_group string, gender string, locality string'),
            ('dim_date', 'date_id date, day_name string, month_name string, month_num int, year int, quarter string, fiscal_quarter string, season string, is_weekend boolean'),
            ('fact_admissions', 'sno bigint, mrd_no string, admission_date date, discharge_date date, admission_type string, los_days int, icu_days int, outcome string, smoking boolean, alcohol boolean, diabetes boolean, hypertension boolean, cad boolean, prior_cmp boolean, ckd boolean, hb decimal(6,2), tlc decimal(10,2), platelets decimal(10,2), glucose decimal(8,2), urea decimal(8,2), creatinine decimal(6,2), bnp decimal(10,2), raised_cardiac_enzymes boolean, ef decimal(6,2), severe_anaemia boolean, anaemia boolean, stable_angina boolean, acs boolean, stemi boolean, atypical_chest_pain boolean, heart_failure boolean, hfref boolean, hfnef boolean, valvular boolean, chb boolean, sss boolean, aki boolean, cva_infract boolean, cva_bleed boolean, af boolean, vt boolean, psvt boolean, congenital boolean, uti boolean, neuro_cardiogenic_syncope boolean, orthostatic boolean, infective_endocarditis boolean, dvt boolean, cardiogenic_shock boolean, shock boolean, pulmonary_embolism boolean, chest_infection boolean, risk_score int, risk_category string')
        ) t(table_name, listed)
    )
)
LEFT JOIN (
    SELECT coalesce(clean, raw) AS column_name, arg_min(description, column_heading) AS description
    FROM (SELECT trim(regexp_replace(replace(lower(column_heading), '.', ''), '[^a-z0-9]+', '_', 'g'), '_') AS raw, column_heading, description
          FROM column_headings WHERE description IS NOT NULL)
    LEFT JOIN (VALUES ('doa', 'admission_date'), ('dod', 'discharge_date'), ('rural', 'locality'), ('type_of_admission_emergency_opd', 'admission_type'),
                      ('duration_of_stay', 'los_days'), ('duration_of_intensive_unit_stay', 'icu_days'), ('dm', 'diabetes'), ('htn', 'hypertension')) r(raw, clean) USING (raw)
    GROUP BY 1
) USING (column_name)
