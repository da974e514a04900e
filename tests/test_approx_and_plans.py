"""Approximate answers stay within their stated error; plans stay on the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeflow import jobs
from aeflow.operators.releases import current_rows
from aeflow.sources.tables import load_current, read_table


def key(r, names):
    return tuple(r[n] for n in names)


def test_approx_distinct_reports(spark, sf001):
    extract = jobs.summary_extract(spark, sf001)
    keys = ["vax_manu", "vax_dose_series", "v_adminby"]
    exact = {key(r, keys): r.n for r in extract.groupBy(*keys).agg(F.count_distinct("vaers_id").alias("n")).collect()}
    for r in jobs.approx_distinct_reports(spark, sf001).collect():
        true = exact[key(r, keys)]
        if true < 100:
            assert r.reports == true
        else:
            assert abs(r.reports - true) <= 0.05 * true


def test_approx_quantiles_rank_error(spark, sf001):
    extract = jobs.summary_extract(spark, sf001)
    keys = ["vax_manu", "vax_dose_series"]
    groups = {}
    for r in extract.select(*keys, "numdays", "age_yrs").collect():
        groups.setdefault(key(r, keys), []).append(r)
    for r in jobs.approx_onset_quantiles(spark, sf001).collect():
        rows = groups[key(r, keys)]
        n = len(rows)
        assert r.n == n
        for col, q, got in (("numdays", 0.5, r.med_onset), ("numdays", 0.9, r.p90_onset),
                            ("age_yrs", 0.5, r.med_age), ("age_yrs", 0.9, r.p90_age)):
            values = sorted(x[col] for x in rows)
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_symptoms_bounds(spark, sf001):
    counts = jobs.symptom_counts(spark, sf001).collect()
    by_cohort = {}
    for r in counts:
        by_cohort.setdefault((r.vax_manu, r.vax_dose_series), {})[r.cleaned_symptoms] = r.symptom_count
    approx = {}
    for r in jobs.approx_top_symptoms(spark, sf001).collect():
        approx.setdefault((r.vax_manu, r.vax_dose_series), []).append(r)
    for cohort, terms in by_cohort.items():
        m = sum(terms.values())
        rows = sorted(approx[cohort], key=lambda r: r.row)
        assert [r.row for r in rows] == list(range(1, len(rows) + 1))
        for r in rows:
            assert abs(r.symptom_count - terms[r.cleaned_symptoms]) <= 0.005 * m
        tenth = sorted(terms.values(), reverse=True)[:10][-1]
        listed = {r.cleaned_symptoms for r in rows}
        for t, c in terms.items():
            if c > tenth + 0.01 * m:
                assert t in listed


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_headline_plans(spark, sf001):
    for name in ("summary_report_strict", "symptom_extract", "top_symptoms_compat",
                 "symptom_counts", "approx_top_symptoms", "cohort_stats"):
        plan = executed_plan(getattr(jobs, name)(spark, sf001))
        assert "Python" not in plan, name


def test_scan_prunes_columns_and_pushes_type_filter(spark, sf001):
    cur = load_current(spark, sf001)
    df = cur.vaccines.filter(F.col("vax_type") == "COVID19").select("vaers_id", "vax_manu")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(vax_type), EqualTo(vax_type,COVID19)" in plan
    assert "vax_lot" not in plan


def test_current_rows_never_shuffles_the_table(spark, sf001):
    plan = executed_plan(current_rows(read_table(spark, sf001, "report_symptoms")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    # The only exchange besides the broadcast is the tiny per-year aggregate.
    assert plan.count("Exchange hashpartitioning(year") <= 1


def test_repartitioning_changes_nothing(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(tuple(r) for r in jobs.top_symptoms_compat(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(tuple(r) for r in jobs.top_symptoms_compat(spark, sf001).collect())
    assert a == b


def test_summary_laws(spark, sf001):
    extract_rows = jobs.summary_extract(spark, sf001).count()
    summary = jobs.summary_report_strict(spark, sf001).collect()
    default = jobs.summary_report(spark, sf001).collect()
    assert sum(r.cases for r in default) == extract_rows
    assert all((r.std_onset is None) == (r.cases == 1) for r in default)
    strict5 = {(r.vax_manu, r.v_adminby): r.cases for r in summary if r.vax_dose_series == "5+"}
    loose = {}
    for r in default:
        if r.vax_dose_series in ("5+", "UNK"):
            loose[(r.vax_manu, r.v_adminby)] = loose.get((r.vax_manu, r.v_adminby), 0) + r.cases
    assert strict5 == loose
