"""Joins between vaccine, report and symptom lines, all on the report id.

The year never takes part: a late follow-up line sits in the next year's
file but still belongs to its report.  Both sides grow with the data, so no
side is hinted for broadcast; the planner uses a sort-merge join and
adaptive execution splits a skewed report id across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_vaccine_report(covid: DataFrame, reports: DataFrame) -> DataFrame:
    """Each vaccine line paired with each report line of the same id (inner).

    Output: ``vaers_id, vax_year, line_no, vax_manu, vax_dose_series,
    v_adminby, numdays, age_yrs``.  Repeated lines multiply.
    """
    v = covid.select("vaers_id", F.col("year").alias("vax_year"), "line_no",
                     "vax_manu", "vax_dose_series")
    r = reports.select("vaers_id", "v_adminby", "numdays", "age_yrs")
    return v.join(r, "vaers_id", "inner")


def join_symptom_vaccine(symptoms: DataFrame, covid: DataFrame) -> DataFrame:
    """Every symptom line paired with every vaccine line of its report.

    A report with k symptom lines and m vaccine lines gives k*m rows: that
    product is the operator's output, so it is only used where the pairs
    themselves are wanted.  Per-report strings over the pairs are built
    without materialising them (see ``plans.symptom_text``).
    """
    s = symptoms.select("vaers_id", "year", F.col("line_no").alias("sym_line_no"), "symptom1")
    v = covid.select("vaers_id", F.col("line_no").alias("vax_line_no"),
                     "vax_manu", "vax_dose_series")
    return (s.join(v, "vaers_id", "inner")
            .select("vaers_id", "year", "sym_line_no", "vax_line_no",
                    "vax_manu", "vax_dose_series", "symptom1"))


def semi_join_vaccine(symptoms: DataFrame, covid: DataFrame) -> DataFrame:
    """Symptom lines of reports with at least one vaccine line, never duplicated."""
    return symptoms.join(covid.select("vaers_id"), "vaers_id", "left_semi")
