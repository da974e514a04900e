"""Names and types of the three source tables and the results."""

from __future__ import annotations

# Source tables as delivered: one row per line of one release file.
REPORTS = "reports"
VACCINES = "report_vaccines"
SYMPTOMS = "report_symptoms"
SOURCE_TABLES = (REPORTS, VACCINES, SYMPTOMS)

# Stored table names derived from the release file names
# (<year>VAERSDATA.csv, <year>VAERSVAX.csv, <year>VAERSSYMPTOMS.csv).
STORED_DATA = "data"
STORED_VAX = "vax"
STORED_SYMPTOMS = "symptoms"
STORED_TABLES = (STORED_DATA, STORED_VAX, STORED_SYMPTOMS)
STORED_FOR_SOURCE = {REPORTS: STORED_DATA, VACCINES: STORED_VAX, SYMPTOMS: STORED_SYMPTOMS}

SYMPTOM_SLOTS = ("symptom1", "symptom2", "symptom3", "symptom4", "symptom5")

COHORT = ("vax_manu", "vax_dose_series")
SUMMARY_KEYS = ("vax_manu", "vax_dose_series", "v_adminby")

# Columns whose type is pinned on ingestion.  The type of any other column
# comes from the first file that a table is loaded from.
# Ids are whole numbers, measures are floating point, codes, doses and
# dates stay text (a dose column of digits must still compare as text).
BIGINT_COLUMNS = ("vaers_id", "line_no")
INT_COLUMNS = ("year",)
DOUBLE_COLUMNS = (
    "age_yrs", "cage_yr", "cage_mo", "hospdays", "numdays", "form_vers",
    "symptomversion1", "symptomversion2", "symptomversion3",
    "symptomversion4", "symptomversion5",
)
TEXT_COLUMNS = (
    "file_name", "recvdate", "rpt_date", "todays_date", "state", "sex", "symptom_text", "died", "datedied",
    "l_threat", "er_visit", "er_ed_visit", "ofc_visit", "hospital", "x_stay", "disable", "birth_defect", "recovd",
    "vax_date", "onset_date", "lab_data", "other_meds", "cur_ill", "history", "prior_vax", "allergies",
    "v_adminby", "v_fundby", "splttype", "vax_type", "vax_manu", "vax_lot", "vax_dose_series", "vax_route",
    "vax_site", "vax_name", *SYMPTOM_SLOTS,
)

SUMMARY_EXTRACT_DDL = (
    "vax_manu string, vax_dose_series string, v_adminby string, vax_date string, "
    "numdays double, age_yrs double, vaers_id bigint"
)
SUMMARY_REPORT_DDL = (
    "vax_manu string, vax_dose_series string, v_adminby string, avg_onset double, "
    "std_onset double, avg_age double, std_age double, cases bigint"
)
TOP_SYMPTOMS_DDL = (
    "vax_manu string, vax_dose_series string, cleaned_symptoms string, "
    "symptom_count bigint, row int"
)
