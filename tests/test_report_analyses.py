"""Signals over time, symptom sets, risk and report checks against brute force, on reports made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

from aeflow.operators.components import connected_components
from aeflow.plans.outcomes import outcome_risk
from aeflow.plans.report_checks import contradictory_reports, duplicate_reports
from aeflow.plans.signals import emerging_signals, uncoded_symptoms
from aeflow.plans.symptom_sets import symptom_sets

SYMPTOMS = "vaers_id long, symptom1 string, symptom2 string, symptom3 string, symptom4 string, symptom5 string"
TERMS = ["chills", "rash", "fever", "pain, left", "cough", "fatigue"]


def symptom_lines(rng: random.Random, ids: range) -> tuple[list[tuple], dict[int, set[str]]]:
    rows, terms = [], defaultdict(set)
    for i in ids:
        for _ in range(rng.choice([0, 1, 1, 2])):
            slots = [rng.choice([*TERMS[:rng.randint(1, 6)], None, " "]) for _ in range(5)]
            rows += [(i, *(rng.choice([s, s.upper(), f" {s}\t"]) if s else s for s in slots))] * rng.choice([1, 1, 2])
            terms[i] |= {s for s in slots if s and s.strip()}
    return rows, {i: t for i, t in terms.items() if t}


def test_emerging_signals(spark):
    rng = random.Random(5)
    rows, terms = symptom_lines(rng, range(150))
    vaccines = [(i, rng.choice(["COVID19", "COVID19", "covid19", "FLU4"])) for i in range(160) for _ in range(rng.randint(0, 2))]
    reports = [(i, rng.choice([f"{date(2020, 12, 20) + timedelta(rng.randint(0, 80)):%m/%d/%Y}", "02/30/2021"]))
               for i in range(155) for _ in range(rng.randint(1, 2))]
    weeks, types = {}, defaultdict(set)
    for i, text in reports:
        if text != "02/30/2021":
            day = date(int(text[6:]), int(text[:2]), int(text[3:5]))
            week = day - timedelta(day.weekday())
            weeks[i] = min(week, weeks.get(i, week))
    for i, kind in vaccines:
        types[i].add(kind)
    base = terms.keys() & types.keys() & weeks.keys()
    expected = {}
    for week in sorted(set(weeks.values())):
        known = [i for i in base if weeks[i] <= week]
        for kind in ("COVID19", "covid19", "FLU4"):
            ours = [i for i in known if kind in types[i]]
            others = [i for i in known if kind not in types[i]]
            for term in TERMS:
                n, m = (sum(term in terms[i] for i in side) for side in (ours, others))
                stands = n >= 3 and bool(others) and Fraction(n, len(ours)) >= 2 * Fraction(m, len(others))
                if stands and (kind, term) not in expected:
                    prr = n / len(ours) / (m / len(others)) if m else None
                    expected[kind, term] = [week, n, prr, True]
                if (kind, term) in expected:
                    expected[kind, term][3] = stands
    got = emerging_signals(spark.createDataFrame(reports, "vaers_id long, recvdate string"),
                           spark.createDataFrame(vaccines, "vaers_id long, vax_type string"),
                           spark.createDataFrame(rows, SYMPTOMS)).collect()
    assert {True, False} == {e[3] for e in expected.values()}
    assert {(r.vax_type, r.cleaned_symptoms): (r.first_week, r.reports, r.prr and round(r.prr, 9), r.lasting) for r in got} \
        == {k: (w, n, prr and round(prr, 9), lasting) for k, (w, n, prr, lasting) in expected.items()}


def test_symptom_sets(spark):
    rows, terms = symptom_lines(random.Random(6), range(400))
    covid = {i: t for i, t in terms.items() if i % 3}
    for one_in in (10, len(covid)):
        expected = {}
        for size in range(2, 7):
            for chosen in combinations(sorted(TERMS), size):
                n = sum(t.issuperset(chosen) for t in covid.values())
                if n and n * one_in >= len(covid):
                    alone = math.prod(sum(c in t for t in covid.values()) / len(covid) for c in chosen)
                    expected[chosen] = (n, round(n / len(covid) / alone, 9))
        vaccines = spark.createDataFrame([(i, "COVID19" if i % 3 else "FLU4") for i in range(410)], "vaers_id long, vax_type string")
        got = symptom_sets(spark.createDataFrame(rows, SYMPTOMS), vaccines, one_in).collect()
        assert len(got) == len(expected) > 5
        assert {tuple(r.terms): (r.reports, round(r.lift, 9)) for r in got} == expected


def test_duplicate_reports(spark):
    rng = random.Random(7)
    rows, terms = symptom_lines(rng, range(200))
    reports = [(i, rng.choice(["F", "M", None]), rng.choice([30.0, 0.5]), rng.choice(["01/01/2021", "01/02/2021"]),
                rng.choice(["01/03/2021", "01/04/2021", None]), rng.choice(["CA", "ca", "NY", "TX", None]))
               for i in range(200) for _ in range(rng.choice([1, 1, 1, 2]))]
    case = {i: i for i in range(200)}
    for a, b in combinations(reports, 2):
        i, j = a[0], b[0]
        same_state = a[5] is None or b[5] is None or a[5].upper() == b[5].upper()
        if i != j and a[1:5] == b[1:5] and None not in a[1:5] and same_state and i in terms and j in terms \
                and 2 * len(terms[i] & terms[j]) >= min(len(terms[i]), len(terms[j])):
            low, high = sorted((case[i], case[j]))
            case = {k: low if c == high else c for k, c in case.items()}
    sizes = defaultdict(int)
    for c in case.values():
        sizes[c] += 1
    got = duplicate_reports(
        spark.createDataFrame(reports, "vaers_id long, sex string, age_yrs double, vax_date string, onset_date string, state string"),
        spark.createDataFrame(rows, SYMPTOMS))
    assert sorted(map(tuple, got.collect())) == sorted((i, c, sizes[c]) for i, c in case.items() if sizes[c] > 1)


def test_contradictory_reports(spark):
    ok = ("01/05/2021", "01/07/2021", "02/01/2021", 2.0, 30.5, 30.0)
    reports = [(1, *ok), (2, "01/05/2021", "01/04/2021", "02/01/2021", -1.0, None, 30.0),
               (3, "01/05/2021", "13/45/2021", "02/01/2021", 7.0, 31.0, 30.0), (4, "01/05/2019", "01/05/2019", "02/01/2021", 1.0, 3.0, 3.0),
               (5, "03/05/2021", None, "02/01/2021", None, None, None), (5, "03/05/2021", None, "02/01/2021", None, None, None)]
    got = contradictory_reports(
        spark.createDataFrame(reports, "vaers_id long, vax_date string, onset_date string, recvdate string, "
                                       "numdays double, age_yrs double, cage_yr double"),
        spark.createDataFrame([(4, "COVID19"), (6, "FLU4"), (1, "COVID19")], "vaers_id long, vax_type string"),
        spark.createDataFrame([(7, *["rash"] * 5)], SYMPTOMS))
    assert sorted(map(tuple, got.collect())) == [
        (2, "order"), (3, "age"), (4, "early"), (4, "interval"), (5, "order"), (6, "no_report"), (7, "no_report")]


def test_outcome_risk_learns_from_terms(spark, work_dir):
    rng = random.Random(8)
    reports, symptoms = [], []
    for i in range(6000):
        grave = rng.random() < 0.03
        reports.append((i, 2020 + i % 3, rng.choice("FM"), rng.uniform(0, 90), "PHM", "Y" if grave else None, None, None, None))
        symptoms.append((i, "Stroke" if grave else "Rash", rng.choice(TERMS), f"term {rng.randint(0, 800)}", None, None))
    ddl = ("vaers_id long, year int, sex string, age_yrs double, v_adminby string, "
           "hospital string, died string, l_threat string, disable string")
    vaccines = spark.createDataFrame([(i, "COVID19", "MODERNA", "1") for i in range(6000)],
                                     "vaers_id long, vax_type string, vax_manu string, vax_dose_series string")
    told = spark.createDataFrame(reports, ddl)
    named = spark.createDataFrame(symptoms, SYMPTOMS)
    rows = outcome_risk(told, vaccines, named, f"{work_dir}/all").collect()
    assert {r.vaers_id for r in rows} == set(range(2, 6000, 3))
    assert min(r.risk for r in rows if r.serious) > max(r.risk for r in rows if not r.serious)
    first_year = outcome_risk(told.where("year = 2020"), vaccines, named, f"{work_dir}/first").collect()
    assert len(first_year) == 2000 and {r.risk for r in first_year} == {None}
    assert outcome_risk(told.limit(0), vaccines, named, f"{work_dir}/none").collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}


def test_uncoded_symptoms_do_not_shuffle_narratives(spark):
    # Narratives and slots made up for the test.
    reports = spark.createDataFrame([
        (1, "Severe CHEST-pain, then chest pain again"), (2, "pain in the chest"), (3, "painful rash"), (4, None),
        (4, "Rash."), (None, "rash")], "vaers_id long, symptom_text string")
    symptoms = spark.createDataFrame([
        (1, "Chest pain", None, None, None, None), (2, "chest  PAIN", "Pain", "?", None, None),
        (5, "Rash", "Chills", None, None, None)], SYMPTOMS)
    # The words of a narrative are many times its size, so no exchange may carry them.
    found = uncoded_symptoms(reports, symptoms)
    assert {tuple(r) for r in found.collect()} == {("chest pain", 1, 0), ("pain", 2, 1), ("rash", 3, 3)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 1, "only named terms are shuffled"
