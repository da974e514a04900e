"""One function per analysis, taking a session and the folder of source tables.

``tables_dir`` holds ``reports.parquet``, ``report_vaccines.parquet`` and
``report_symptoms.parquet`` (one row per line of each release file).  Each
function returns a DataFrame; the ones that publish a result also write it
below the session's checkpoint folder (``spark.checkpoint.dir``) and return
the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow import schemas
from aeflow.functions import codes, text
from aeflow.operators import aggregates, cleaning, display, joins, ordering, per_report, ranking
from aeflow.operators.releases import current_rows
from aeflow.operators.releases import latest_release_rows as _latest_release_rows
from aeflow.operators.releases import release_changes as _release_changes
from aeflow.plans import (
    outcomes, report_checks, signals, summary, summary_updates, symptom_ranking, symptom_sets as _symptom_sets,
    symptom_text,
)
from aeflow.session import new_work_dir
from aeflow.sources import release_files, results, sql_tables
from aeflow.sources.tables import load_current, load_sources


def _covid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.filter_vaccine_type(load_current(spark, tables_dir).vaccines, "COVID19")


def _summary(spark: SparkSession, tables_dir: str, dose_rule: str = "default") -> DataFrame:
    cur = load_current(spark, tables_dir)
    return summary.summary_report(cur.vaccines, cur.reports, dose_rule)


def _extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current(spark, tables_dir)
    return summary.summary_extract(cur.vaccines, cur.reports)


def _ade(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current(spark, tables_dir)
    return symptom_text.symptom_extract(cur.symptoms, cur.vaccines)


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current(spark, tables_dir)
    return symptom_ranking.symptom_counts(cur.symptoms, cur.vaccines)


def _top(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = load_current(spark, tables_dir)
    return symptom_ranking.top_symptoms(cur.symptoms, cur.vaccines)


# Summary family -------------------------------------------------------------

def summary_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccine lines of COVID-19 vaccines joined to their report and cleaned."""
    return _extract(spark, tables_dir)


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship summary, saved as the table ``stats_vis`` and exported as CSV."""
    out = new_work_dir(spark, "summary_report")
    stored = results.save_table(_summary(spark, tables_dir), "stats_vis", f"{out}/table")
    results.export_csv(stored, f"{out}/stats_vis.csv")
    return stored


def summary_report_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary under the strict dose rule ('UNK' and anything above 4 read '5+')."""
    return _summary(spark, tables_dir, "strict")


def summary_notebook_twin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary without null-manufacturer groups, saved as a typed snapshot."""
    cur = load_current(spark, tables_dir)
    twin = summary.summary_notebook_twin(cur.vaccines, cur.reports)
    return results.snapshot(twin, new_work_dir(spark, "summary_notebook_twin"))


def cohort_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Onset and age statistics per manufacturer and dose."""
    return aggregates.cohort_stats(_extract(spark, tables_dir), keys=schemas.COHORT)


def cases_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per manufacturer and dose, and per manufacturer and site."""
    return aggregates.cases_breakdown(_summary(spark, tables_dir))


def approx_distinct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reports next to the exact cases of each summary group."""
    return aggregates.approx_distinct_reports(_extract(spark, tables_dir))


def approx_onset_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of onset and age per cohort."""
    return aggregates.approx_quantiles(_extract(spark, tables_dir))


# Symptom family -------------------------------------------------------------

def symptom_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One joined symptom string per COVID-19 report with its cohort."""
    return _ade(spark, tables_dir)


def report_symptom_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One joined symptom string per COVID-19 report, saved as a table."""
    cur = load_current(spark, tables_dir)
    listed = symptom_text.report_symptom_list(cur.symptoms, cur.vaccines)
    return results.save_table(listed, "report_symptom_list",
                              new_work_dir(spark, "report_symptom_list"))


def concat_per_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's symptom slots joined across its lines."""
    return per_report.concat_per_report(load_current(spark, tables_dir).symptoms)


def pick_per_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first COVID-19 vaccine line of each report."""
    return per_report.pick_per_report(_covid(spark, tables_dir))


def concat_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All symptom strings of a cohort joined into one string."""
    return symptom_text.concat_per_cohort(_ade(spark, tables_dir))


def symptom_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per cohort and normalised term."""
    return _counts(spark, tables_dir)


def symptom_counts_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per normalised term across cohorts."""
    cur = load_current(spark, tables_dir)
    return symptom_ranking.symptom_counts_global(cur.symptoms, cur.vaccines)


def top_symptoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most reported terms per cohort, saved as ``top_ades`` and exported as CSV."""
    out = new_work_dir(spark, "top_symptoms")
    stored = results.save_table(_top(spark, tables_dir), "top_ades", f"{out}/table")
    results.export_csv(stored, f"{out}/top_ades.csv")
    return stored


def top_symptoms_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent pieces per cohort, counted as the joined string reads."""
    return symptom_text.top_symptoms_compat(_ade(spark, tables_dir))


def top_n_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most reported terms per cohort."""
    return ranking.top_terms_per_cohort(_counts(spark, tables_dir), n=3)


def top_one_per_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cohort's leading term."""
    return (_top(spark, tables_dir).filter(F.col("row") == 1)
            .select("vax_manu", "vax_dose_series", "cleaned_symptoms", "symptom_count"))


def top_cohorts_per_symptom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten cohorts reporting each term most."""
    return ranking.top_cohorts_per_term(_counts(spark, tables_dir), n=10)


def approx_top_symptoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated ten most reported terms per cohort from per-task sketches."""
    cur = load_current(spark, tables_dir)
    return symptom_ranking.approx_top_symptoms(cur.symptoms, cur.vaccines)


def strip_empty_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report's symptom string without ' ,' pairs."""
    return symptom_text.strip_report_slots(_ade(spark, tables_dir))


def explode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased comma-separated pieces of each report's symptom string."""
    return symptom_text.explode_terms(_ade(spark, tables_dir))


def coalesce_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symptom line's five slots joined with ', '."""
    sym = load_current(spark, tables_dir).symptoms
    return sym.select("vaers_id", "line_no", text.coalesce_concat().alias("joined"))


def row_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symptom-extract row at zero-based position 2 by report id."""
    return ordering.row_at(_ade(spark, tables_dir), ["vaers_id"], 2)


# Source-table operators -----------------------------------------------------

def latest_release_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the three tables, tagged, written as the stored tables."""
    src = load_sources(spark, tables_dir)
    out = new_work_dir(spark, "latest_release_rows")
    stored = {}
    for name, df in ((schemas.REPORTS, src.reports), (schemas.VACCINES, src.vaccines),
                     (schemas.SYMPTOMS, src.symptoms)):
        stored[name] = results.save_table(current_rows(df), f"current_{name}",
                                          f"{out}/{name}", partition_by=["year"])
    # The stored tables hold one release per year, so tagging them is the merge.
    return _latest_release_rows(stored)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccine lines with only the columns the analysis uses."""
    return cleaning.project_columns(load_current(spark, tables_dir).vaccines)


def filter_vaccine_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID-19 vaccine lines (exact type match)."""
    return _covid(spark, tables_dir).select("vaers_id", "year", "line_no", "vax_manu",
                                            "vax_dose_series")


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines with onset, age, vaccination date and site all present."""
    cols = ["numdays", "age_yrs", "vax_date", "v_adminby"]
    rep = load_current(spark, tables_dir).reports
    return cleaning.drop_incomplete(rep, cols).select("vaers_id", *cols)


def decode_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines with the site code replaced by its name."""
    rep = load_current(spark, tables_dir).reports
    return rep.select("vaers_id", "released_at", codes.decode_site("v_adminby").alias("v_adminby"))


def bucket_dose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccine lines with their dose bucket under the default rule."""
    vax = load_current(spark, tables_dir).vaccines
    return vax.select("vaers_id", "line_no", "vax_dose_series",
                      codes.bucket_dose("vax_dose_series").alias("dose_bucket"))


def bucket_dose_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccine lines with their dose bucket under the strict rule."""
    vax = load_current(spark, tables_dir).vaccines
    return vax.select("vaers_id", "line_no", "vax_dose_series",
                      codes.bucket_dose_strict("vax_dose_series").alias("dose_bucket"))


def join_vaccine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """COVID-19 vaccine lines paired with their report lines."""
    cur = load_current(spark, tables_dir)
    return joins.join_vaccine_report(cleaning.filter_vaccine_type(cur.vaccines), cur.reports)


def join_symptom_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symptom line paired with every COVID-19 vaccine line of its report."""
    cur = load_current(spark, tables_dir)
    return joins.join_symptom_vaccine(cur.symptoms, cleaning.filter_vaccine_type(cur.vaccines))


def semi_join_vaccine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptom lines of reports with a COVID-19 vaccine line."""
    cur = load_current(spark, tables_dir)
    return (joins.semi_join_vaccine(cur.symptoms, cleaning.filter_vaccine_type(cur.vaccines))
            .select("vaers_id", "year", "line_no", "symptom1"))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each dose value of the vaccine lines."""
    return aggregates.value_counts(load_current(spark, tables_dir).vaccines, "vax_dose_series")


def count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct reports with symptom lines."""
    return aggregates.count_distinct(load_current(spark, tables_dir).symptoms, "vaers_id")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct manufacturers of the vaccine lines, null included."""
    return aggregates.distinct_values(load_current(spark, tables_dir).vaccines, "vax_manu")


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current symptom lines."""
    return aggregates.row_count(load_current(spark, tables_dir).symptoms)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of each report column."""
    return aggregates.column_profile(load_current(spark, tables_dir).reports)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five report lines by id and release."""
    rep = load_current(spark, tables_dir).reports
    return ordering.preview_rows(rep, ["vaers_id", "released_at"], 5).select(
        "pos", "vaers_id", "recvdate", "age_yrs", "v_adminby")


# Dashboard views ------------------------------------------------------------

def peak_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary group with the most cases."""
    return ordering.peak_group(_summary(spark, tables_dir))


def dashboard_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline card of the dashboard."""
    return display.dashboard_headline(_summary(spark, tables_dir))


def cohort_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows of Pfizer-BioNTech dose 2."""
    return display.cohort_slice(_summary(spark, tables_dir), "PFIZER\\BIONTECH", "2")


def ranked_symptom_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked terms of Moderna dose 1 for display."""
    return display.ranked_symptom_slice(_top(spark, tables_dir), "MODERNA", "1")


def category_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary in the dashboard's manufacturer and dose order."""
    return ordering.category_order(_summary(spark, tables_dir))


def multi_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary by cases descending, age ascending, then keys."""
    specs = [("cases", False), ("avg_age", True), ("vax_manu", True),
             ("vax_dose_series", True), ("v_adminby", True)]
    return ordering.multi_sort(_summary(spark, tables_dir), specs)


def round_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with measures rounded half to even to two decimals."""
    return display.round_measures(_summary(spark, tables_dir))


def format_headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display texts of each rounded summary row."""
    return display.format_headline(display.round_measures(_summary(spark, tables_dir)))


# Sinks and sources of results ------------------------------------------------

def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary exported as CSV to a fresh folder and read back with its schema."""
    return results.export_csv(_summary(spark, tables_dir), new_work_dir(spark, "export_csv"))


def scan_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats table written as CSV and read back with inferred types."""
    path = new_work_dir(spark, "stats_csv")
    _extract(spark, tables_dir).write.options(**results.CSV_WRITE_OPTIONS).csv(path)
    return results.read_csv_inferred(spark, path)


def snapshot_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook summary saved as a typed snapshot, written twice to one path."""
    cur = load_current(spark, tables_dir)
    twin = summary.summary_notebook_twin(cur.vaccines, cur.reports)
    path = new_work_dir(spark, "snapshot")
    results.snapshot(twin, path)
    return results.snapshot(twin, path)


def sql_over_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows registered as data, vax and symptoms, then the bound extraction."""
    cur = load_current(spark, tables_dir)
    cur.reports.createOrReplaceTempView("data")
    cur.vaccines.createOrReplaceTempView("vax")
    cur.symptoms.createOrReplaceTempView("symptoms")
    lines_with_report = """
        WITH wanted AS (SELECT vaers_id, vax_manu, vax_dose_series FROM vax WHERE vax_type = :kind)
        SELECT vax_manu, vax_dose_series, v_adminby, vax_date, numdays, age_yrs, vaers_id
        FROM wanted JOIN data USING (vaers_id)
    """
    return sql_tables.sql_over_tables(spark, lines_with_report, {"kind": "COVID19"})


def cohort_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per manufacturer, dose and month of vaccination, to follow a cohort over time."""
    return summary.cohort_trend(summary_extract(spark, tables_dir))


def tag_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and table name of each distinct release file name."""
    src = load_sources(spark, tables_dir)
    names = (src.reports.select("file_name").unionByName(src.vaccines.select("file_name"))
             .unionByName(src.symptoms.select("file_name")).distinct())
    return release_files.tag_from_filename(names)


def display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary with the dashboard's column labels."""
    return display.display_labels(_summary(spark, tables_dir))


# Signals and changes ---------------------------------------------------------

def serious_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of death, danger to life, hospital stay or disability per cohort."""
    cur = load_current(spark, tables_dir)
    return outcomes.serious_outcomes(cur.reports, cur.vaccines)


def symptom_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptoms that a vaccine type's reports name more often than others do."""
    cur = load_current(spark, tables_dir)
    return signals.symptom_signals(cur.vaccines, cur.symptoms)


def uncoded_symptoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptoms that narratives name but the coded lines leave out."""
    cur = load_current(spark, tables_dir)
    return signals.uncoded_symptoms(cur.reports, cur.symptoms)


def emerging_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week in which each symptom first stood out among a vaccine type's reports."""
    cur = load_current(spark, tables_dir)
    return signals.emerging_signals(cur.reports, cur.vaccines, cur.symptoms)


def symptom_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptoms that at least one in a hundred COVID-19 reports names together."""
    cur = load_current(spark, tables_dir)
    return _symptom_sets.symptom_sets(cur.symptoms, cur.vaccines)


def outcome_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each report of the latest year is to be serious, judged by earlier years."""
    cur = load_current(spark, tables_dir)
    return outcomes.outcome_risk(cur.reports, cur.vaccines, cur.symptoms, new_work_dir(spark, "report-traits"))


def contradictory_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose fields contradict each other, by kind of contradiction."""
    cur = load_current(spark, tables_dir)
    return report_checks.contradictory_reports(cur.reports, cur.vaccines, cur.symptoms)


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that tell of the same case under different ids."""
    cur = load_current(spark, tables_dir)
    return report_checks.duplicate_reports(cur.reports, cur.symptoms)


def update_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary after each release, updated by recomputing only what the release touches."""
    src = load_sources(spark, tables_dir)
    return summary_updates.summary_after_each_release(src.vaccines, src.reports)


def release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the latest release of a year changed in each table."""
    src = load_sources(spark, tables_dir)
    return _release_changes({schemas.REPORTS: src.reports, schemas.VACCINES: src.vaccines,
                             schemas.SYMPTOMS: src.symptoms})
