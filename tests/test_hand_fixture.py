"""Hand-checked results on a seven-report fixture."""

from __future__ import annotations

import pytest

from aeflow.plans import summary, symptom_ranking, symptom_text
from tests import fixtures as fx


@pytest.fixture(scope="module")
def tables(spark):
    return (fx.current(spark, fx.REPORTS, fx.REPORTS_DDL),
            fx.current(spark, fx.VACCINES, fx.VACCINES_DDL),
            fx.current(spark, fx.SYMPTOMS, fx.SYMPTOMS_DDL))


def test_summary_report(tables):
    reports, vaccines, _ = tables
    rows = {(r.vax_manu, r.vax_dose_series, r.v_adminby): r
            for r in summary.summary_report(vaccines, reports).collect()}
    # Report 5 lacks an age, 6 is not COVID-19, 7 lacks a dose; 2 counts twice.
    assert set(rows) == {("JANSSEN", "5+", "ZZZ"), ("MODERNA", "1", "Pharmacy"),
                         ("MODERNA", "2", "Pharmacy"), ("PFIZER\\BIONTECH", "UNK", "Private")}
    m1 = rows[("MODERNA", "1", "Pharmacy")]
    assert m1.cases == 2 and m1.avg_onset == 2.0 and m1.avg_age == 40.0
    assert round(m1.std_onset, 4) == 2.8284 and round(m1.std_age, 4) == 14.1421
    j = rows[("JANSSEN", "5+", "ZZZ")]
    assert j.cases == 1 and j.avg_onset == 36500.0 and j.std_onset is None and j.std_age is None


def test_summary_strict_reads_unk_as_five_plus(tables):
    reports, vaccines, _ = tables
    keys = {(r.vax_manu, r.vax_dose_series) for r in
            summary.summary_report(vaccines, reports, dose_rule="strict").collect()}
    assert ("PFIZER\\BIONTECH", "5+") in keys and ("PFIZER\\BIONTECH", "UNK") not in keys


def test_symptom_extract_strings(tables):
    _, vaccines, symptoms = tables
    got = {r.vaers_id: r.all_symptoms
           for r in symptom_text.symptom_extract(symptoms, vaccines).collect()}
    assert got == {
        1: "Chills, Headache, , , ",
        2: "Arthralgia, Arthralgia, Chills, Chills, , , , , , ",
        3: "Chills, Rash, Cough, , Fatigue, , Nausea, , Pain, ",
        5: "Headache, , , , ",
    }


def test_top_symptoms_counts_each_slot_once(tables):
    _, vaccines, symptoms = tables
    got = [(r.cleaned_symptoms, r.symptom_count, r.row) for r in
           symptom_ranking.top_symptoms(symptoms, vaccines).filter(
               "vax_manu = 'MODERNA' AND vax_dose_series = '1'").orderBy("row").collect()]
    assert got == [("chills", 2, 1), ("headache", 2, 2), ("arthralgia", 1, 3)]


def test_top_symptoms_compat_counts_as_string_reads(tables):
    _, vaccines, symptoms = tables
    ade = symptom_text.symptom_extract(symptoms, vaccines)
    got = [(r.cleaned_symptoms, r.symptom_count) for r in
           symptom_text.top_symptoms_compat(ade).filter(
               "vax_manu = 'MODERNA' AND vax_dose_series = '1'").orderBy("row").collect()]
    assert got == [(" chills", 2), (" ", 1), (" arthralgia", 1), (" headache", 1),
                   ("arthralgia", 1), ("chills", 1), ("headache", 1)]


def test_display_labels(tables):
    from aeflow.operators.display import display_labels
    reports, vaccines, _ = tables
    cols = display_labels(summary.summary_report(vaccines, reports)).columns
    assert cols == ["Manufacturer", "Dose Number", "Administration Location", "Average Onset (Days)",
                    "Standard Deviation of Onset (Days)", "Average Age (Years)",
                    "Standard Deviation of Age (Years)", "Number of Cases"]
