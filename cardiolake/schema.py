"""Names, code maps, bands and presets of the cardiac-admissions workload.

Everything that describes the source exports or the reporting vocabulary lives
here, so that operators stay generic and take these as arguments.
"""

from __future__ import annotations

# Raw export headings as landed (lower case, dots dropped, other runs of
# non-alphanumerics as "_"), in export order.
RAW_COLUMNS = [
    "sno", "mrd_no", "doa", "dod", "age", "gender", "rural",
    "type_of_admission_emergency_opd", "month_year", "duration_of_stay",
    "duration_of_intensive_unit_stay", "outcome", "smoking", "alcohol", "dm", "htn",
    "cad", "prior_cmp", "ckd", "hb", "tlc", "platelets", "glucose", "urea",
    "creatinine", "bnp", "raised_cardiac_enzymes", "ef", "severe_anaemia", "anaemia",
    "stable_angina", "acs", "stemi", "atypical_chest_pain", "heart_failure", "hfref",
    "hfnef", "valvular", "chb", "sss", "aki", "cva_infract", "cva_bleed", "af", "vt",
    "psvt", "congenital", "uti", "neuro_cardiogenic_syncope", "orthostatic",
    "infective_endocarditis", "dvt", "cardiogenic_shock", "shock",
    "pulmonary_embolism", "chest_infection",
]

# Columns the landing step adds to every export line.
LANDING_COLUMNS = ["source_file", "source_line", "exported_at"]

# Raw heading -> clean name, for the columns that change name.
RENAMES = {
    "doa": "admission_date",
    "dod": "discharge_date",
    "rural": "locality",
    "type_of_admission_emergency_opd": "admission_type",
    "duration_of_stay": "los_days",
    "duration_of_intensive_unit_stay": "icu_days",
    "dm": "diabetes",
    "htn": "hypertension",
}

# The 36 yes/no columns, raw names, in export order.
RAW_FLAGS = [
    "smoking", "alcohol", "dm", "htn", "cad", "prior_cmp", "ckd",
    "raised_cardiac_enzymes", "severe_anaemia", "anaemia", "stable_angina", "acs",
    "stemi", "atypical_chest_pain", "heart_failure", "hfref", "hfnef", "valvular",
    "chb", "sss", "aki", "cva_infract", "cva_bleed", "af", "vt", "psvt", "congenital",
    "uti", "neuro_cardiogenic_syncope", "orthostatic", "infective_endocarditis",
    "dvt", "cardiogenic_shock", "shock", "pulmonary_embolism", "chest_infection",
]
FLAGS = [RENAMES.get(c, c) for c in RAW_FLAGS]

# The eight lab measurements, in export order of the cleaned table.
LABS = ["hb", "tlc", "platelets", "glucose", "urea", "creatinine", "bnp", "ef"]

# Warehouse precision of each lab (two decimal places each).
LAB_DECIMALS = {
    "hb": "decimal(6,2)", "tlc": "decimal(10,2)", "platelets": "decimal(10,2)",
    "glucose": "decimal(8,2)", "urea": "decimal(8,2)", "creatinine": "decimal(6,2)",
    "bnp": "decimal(10,2)", "ef": "decimal(6,2)",
}

# Source texts read as missing in every column (compared trimmed, case ignored).
NULL_TOKENS = ["", "NA", "N/A", "NULL", "NAN"]

# Sentinel text the exports use for a lab that was not measured.
EMPTY_SENTINEL = "EMPTY"

# Code maps: trimmed, upper-cased source code -> label.
LOCALITY_CODES = {"R": "Rural", "U": "Urban"}
ROUTE_CODES = {"E": "Emergency", "O": "OPD"}
OUTCOME_CODES = {"DISCHARGE": "Discharged", "EXPIRY": "Expired", "DAMA": "DAMA"}
GENDER_CODES = {"M": "Male", "F": "Female"}

OUTCOMES = ["Discharged", "Expired", "DAMA"]
ROUTES = ["Emergency", "OPD"]
LOCALITIES = ["Rural", "Urban"]
RISK_TIERS = ["Low Risk", "Moderate Risk", "High Risk", "Critical Risk"]

# Raw codes that must never survive decoding.
RAW_CODE_VALUES = ["R", "U", "E", "O", "DISCHARGE", "EXPIRY"]

# Month abbreviations of the `Mon-yy` label, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]

# Two-digit years below this pivot are 20yy, the rest 19yy.
TWO_DIGIT_YEAR_PIVOT = 69

# Season by calendar month.
SEASON_MONTHS = {
    "Summer": [3, 4, 5],
    "Monsoon": [6, 7, 8, 9],
    "Post-Monsoon": [10, 11],
    "Winter": [12, 1, 2],
}

# Age bands, inclusive bounds in whole years.
AGE_GROUPS = [("Under 40", 1, 39), ("40-60", 40, 60), ("61-80", 61, 80), ("Over 80", 81, 200)]

# Ejection-fraction bands: label and lower bound, highest first; null is "Not Measured".
EF_BANDS = [
    ("1. Normal EF (55%+)", 55),
    ("2. Mildly Reduced (40-54%)", 40),
    ("3. Moderately Reduced (30-39%)", 30),
    ("4. Severely Reduced (under 30%)", None),
]
EF_NOT_MEASURED = "5. Not Measured"

# Condition cohorts of the reporting marts: label and flag column.
MART_CONDITIONS = [
    ("Cardiogenic Shock", "cardiogenic_shock"),
    ("STEMI", "stemi"),
    ("CKD", "ckd"),
    ("Heart Failure", "heart_failure"),
    ("Diabetes", "diabetes"),
    ("Hypertension", "hypertension"),
]

# Conditions ranked by the dashboard (the mart cohorts plus acute kidney injury).
DASHBOARD_CONDITIONS = ["cardiogenic_shock", "stemi", "ckd", "heart_failure",
                        "diabetes", "hypertension", "aki"]

# Flags profiled for prevalence: seven comorbidities, then four cardiac conditions.
PREVALENCE_FLAGS = ["smoking", "alcohol", "diabetes", "hypertension", "cad", "prior_cmp",
                    "ckd", "stemi", "heart_failure", "cardiogenic_shock", "aki"]

# Plausibility limits for raw clinical columns (clean name, raw name, low, high).
OUTLIER_LIMITS = [
    ("age", "age", 15, 100),
    ("los_days", "duration_of_stay", None, 60),
    ("ef", "ef", 5, 85),
    ("creatinine", "creatinine", None, 15),
    ("glucose", "glucose", None, 1000),
    ("hb", "hb", 2, 20),
]

# Columns summarised after numeric reading (clean name, raw name).
NUMERIC_SUMMARY_COLUMNS = [("age", "age"), ("los_days", "duration_of_stay"), ("ef", "ef"),
                           ("creatinine", "creatinine"), ("glucose", "glucose"), ("hb", "hb")]

# Expectations measured on the original 15,757-row hospital export. The quality
# jobs use them unless given others; any other dataset needs its own.
ORIGINAL_EXPORT_PRESET = {
    "row_count": 15757,
    "patient_count": 12244,
    "death_count": 1105,
    "mortality_band": (6.5, 7.5),
    "emergency_band": (68.0, 71.0),
    "shock_mortality_band": (45.0, 50.0),
}

# Significance level of every test.
ALPHA = 0.05

# Patient number shared by unidentified walk-in patients.
WALK_IN_MRD = "9999999"


def cleaned_columns() -> list[str]:
    """Column order of the cleaned admissions table."""
    return (["sno", "mrd_no", "admission_date", "discharge_date", "age", "gender",
             "locality", "admission_type", "month_year", "los_days", "icu_days", "outcome"]
            + FLAGS + LABS + ["age_group", "season", "risk_score", "risk_category"])
