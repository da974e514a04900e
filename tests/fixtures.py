"""Small hand-checkable source tables built in the tests."""

from __future__ import annotations

from datetime import datetime

RELEASE = datetime(2022, 3, 11, 9, 0)
EARLY = datetime(2022, 2, 4, 9, 0)

REPORTS_DDL = ("vaers_id bigint, year int, released_at timestamp, age_yrs double, "
               "vax_date string, numdays double, v_adminby string")
VACCINES_DDL = ("vaers_id bigint, year int, released_at timestamp, line_no bigint, "
                "vax_type string, vax_manu string, vax_dose_series string")
SYMPTOMS_DDL = ("vaers_id bigint, year int, released_at timestamp, line_no bigint, "
                "symptom1 string, symptom2 string, symptom3 string, symptom4 string, symptom5 string")

REPORTS = [
    (1, 2021, RELEASE, 30.0, "01/05/2021", 0.0, "PHM"),
    (2, 2021, RELEASE, 50.0, "01/06/2021", 4.0, "PHM"),
    (3, 2021, RELEASE, 40.0, "02/01/2021", 1.0, "PVT"),
    (4, 2022, RELEASE, 70.0, "01/10/2022", 36500.0, "ZZZ"),
    (5, 2022, RELEASE, None, "01/11/2022", 2.0, "SEN"),
    (6, 2022, RELEASE, 20.0, "01/12/2022", 3.0, "SCH"),
    (7, 2022, RELEASE, 60.0, "01/13/2022", 5.0, "MIL"),
    # An earlier release of 2022 that the later one replaces.
    (4, 2022, EARLY, 99.0, "01/10/2022", 1.0, "PHM"),
]
VACCINES = [
    (1, 2021, RELEASE, 1, "COVID19", "MODERNA", "1"),
    (2, 2021, RELEASE, 1, "COVID19", "MODERNA", "1"),
    (2, 2021, RELEASE, 2, "COVID19", "MODERNA", "2"),
    (3, 2021, RELEASE, 1, "COVID19", "PFIZER\\BIONTECH", "UNK"),
    (4, 2022, RELEASE, 1, "COVID19", "JANSSEN", "7+"),
    (5, 2022, RELEASE, 1, "COVID19", "MODERNA", "1"),
    (6, 2022, RELEASE, 1, "FLU4", "OTHER", "1"),
    (7, 2022, RELEASE, 1, "COVID19", "MODERNA", None),
    (4, 2022, EARLY, 1, "COVID19", "JANSSEN", "UNK"),
]
SYMPTOMS = [
    (1, 2021, RELEASE, 1, "Chills", "Headache", None, None, None),
    (2, 2021, RELEASE, 1, "Arthralgia", "Chills", None, None, None),
    (3, 2021, RELEASE, 1, "Chills", "Cough", "Fatigue", "Nausea", "Pain"),
    (3, 2021, RELEASE, 2, "Rash", None, None, None, None),
    (5, 2022, RELEASE, 1, "Headache", None, None, None, None),
    (6, 2022, RELEASE, 1, "Pyrexia", None, None, None, None),
    (7, 2022, RELEASE, 1, "Syncope", None, None, None, None),
]


def current(spark, rows, ddl):
    from aeflow.operators.releases import current_rows
    return current_rows(spark.createDataFrame(rows, ddl))
