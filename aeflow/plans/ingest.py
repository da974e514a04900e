"""Loading yearly releases into the stored tables, and rebuilding the results."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeflow import schemas
from aeflow.plans import summary, symptom_ranking, symptom_text
from aeflow.sources import results
from aeflow.sources.release_files import ReleaseFile, find_year_files, line_problem, scan_records
from aeflow.sources.store import Store


UNUSABLE = ("id", "surplus")
"""Problems that keep a line from being stored; lines with others are stored with nulls."""

PROBLEM_LINES = ("file_name string, line bigint, vaers_id string, problem string, stored boolean, "
                 "record string, year int")


@dataclass
class IngestReport:
    """What one load did: tables written, (table, year) pairs skipped, and damaged lines per file."""

    written: list[str] = field(default_factory=list)
    skipped: list[tuple[str, int]] = field(default_factory=list)
    problems: dict[str, int] = field(default_factory=dict)


def problem_table(table: str) -> str:
    """The stored table that holds the damaged lines of ``table``'s files."""
    return f"{table}_problems"


def ingest_year(spark: SparkSession, release_root: str, year: int, current_year: int,
                store: Store, only_tables: list[str] | None = None) -> IngestReport:
    """Load one year's release files into the store.

    Files are found in ``<release_root>/<year>VAERSData`` by their '.csv'
    suffix and tagged with year and table from their names.  A table is
    created from its first file.  The current year is replaced whole (a
    repeated load gives the same rows); a past year is loaded once and
    skipped, and reported, if the table already holds it.  Other years are
    never touched.  All tables change together when the last file is written, so a
    stopped load changes nothing and is finished by running it again.
    ``only_tables`` restricts the load to some of the tables.
    """
    report = IngestReport()
    with store.one_version():
        for f in find_year_files(spark, release_root, year):
            if only_tables is None or f.table in only_tables:
                ingest_file(spark, f, current_year, store, report)
    return report


def ingest_file(spark: SparkSession, f: ReleaseFile, current_year: int, store: Store,
                report: IngestReport | None = None) -> IngestReport:
    """Apply one release file: replace its year if current, else load it once.

    No line is lost unnoticed.  Lines whose report id is unreadable or that have
    surplus fields are kept apart, whole; lines with an unreadable number or missing
    fields are stored with nulls.  Both kinds are listed in ``problem_table``, and the
    stored lines and those kept apart add up to the file's lines.
    """
    report = report if report is not None else IngestReport()
    if f.year != current_year and f.year in store.years(f.table):
        report.skipped.append((f.table, f.year))
        return report
    marks = ["_line", "_record", "_surplus"]
    rows = scan_records(spark, f.path).withColumn("year", F.lit(f.year).cast("int"))
    if not store.exists(f.table):
        store.create_table(f.table, rows.where(F.coalesce(~line_problem({}).isin(*UNUSABLE), F.lit(True))).drop(*marks))
    stored_types = {c.name: c.dataType.simpleString() for c in store.schema(f.table)}
    rows = rows.withColumn("_problem", line_problem({c: stored_types[c] for c in rows.columns if c in stored_types}))
    seen = Observation()
    usable = F.coalesce(~F.col("_problem").isin(*UNUSABLE), F.lit(True))
    checked = rows.observe(seen, F.count("_problem").alias("problems"))
    store.replace_year(f.table, f.year, checked.where(usable).drop(*marks, "_problem"))
    report.written.append(f.table)
    report.problems[f.file_name] = seen.get["problems"]
    aside = problem_table(f.table)
    if report.problems[f.file_name] or f.year in store.years(aside):
        damaged = rows.where("_problem is not null").select(
            F.lit(f.file_name).alias("file_name"), F.col("_line").alias("line"), "vaers_id",
            F.col("_problem").alias("problem"), usable.alias("stored"), F.col("_record").alias("record"), "year")
        store.create_table(aside, damaged, StructType.fromDDL(PROBLEM_LINES))
        store.replace_year(aside, f.year, damaged)
    return report


def problem_lines(store: Store, tables=schemas.STORED_TABLES) -> DataFrame:
    """All damaged lines of the files that the stored tables were loaded from.

    ``file_name, line, vaers_id, problem, stored, record, year``: the id as the file
    has it, the problem (see ``line_problem``), whether the line was stored, and its text.
    """
    held = [store.table(problem_table(t)) for t in tables if store.exists(problem_table(t))]
    return reduce(DataFrame.unionByName, held, store.spark.createDataFrame([], PROBLEM_LINES))


def stored_rows(store: Store, tables=schemas.STORED_TABLES) -> DataFrame:
    """Every stored row tagged by table: ``table_name, vaers_id, year, row``.

    ``row`` holds the other columns as JSON text (nulls written out).
    """
    parts = []
    for name in tables:
        if not store.exists(name):
            continue
        t = store.table(name)
        others = [c for c in t.columns if c not in ("vaers_id", "year")]
        parts.append(t.select(
            F.lit(name).alias("table_name"), F.col("vaers_id").cast("bigint").alias("vaers_id"),
            F.col("year").cast("int").alias("year"),
            F.to_json(F.struct(*others), {"ignoreNullFields": "false"}).alias("row")))
    if not parts:
        return store.spark.createDataFrame([], "table_name string, vaers_id bigint, year int, row string")
    return reduce(DataFrame.unionByName, parts)


def backfill(spark: SparkSession, releases: list[tuple[str, int]], current_year: int,
             store: Store) -> IngestReport:
    """Load releases in the given order (oldest first): ``(release_root, year)`` pairs."""
    total = IngestReport()
    for root, year in releases:
        r = ingest_year(spark, root, year, current_year, store)
        total.written.extend(r.written)
        total.skipped.extend(r.skipped)
        total.problems.update(r.problems)
    return total


REFRESH_COLUMNS = (
    "result string, vax_manu string, vax_dose_series string, v_adminby string, "
    "cleaned_symptoms string, avg_onset double, std_onset double, avg_age double, "
    "std_age double, cases bigint, symptom_count bigint, row int"
)


def refresh_reports(spark: SparkSession, release_root: str, year: int, current_year: int,
                    store: Store, out_dir: str, rebuild: bool = True, dose_rule: str = "default",
                    as_joined_text: bool = False) -> DataFrame:
    """Ingest a year, then rebuild and export the summary and the symptom ranking.

    With ``rebuild`` the three stored tables must exist (``data``, ``vax``,
    ``symptoms``); the summary and the ranking are computed from the stored
    tables, saved as tables and exported as CSV with a header and no index
    column.  ``dose_rule`` holds for both; ``as_joined_text`` counts symptoms as
    they stand in a cohort's joined text (see ``symptom_text``) instead of by
    normalised term.  Returns both exports read back, tagged by result name.
    """
    ingest_year(spark, release_root, year, current_year, store)
    if not rebuild:
        return spark.createDataFrame([], REFRESH_COLUMNS)
    store.require(schemas.STORED_TABLES)
    vax = store.table(schemas.STORED_VAX)
    data = store.table(schemas.STORED_DATA)
    sym = store.table(schemas.STORED_SYMPTOMS)
    ranking = (symptom_text.top_symptoms_compat(symptom_text.symptom_extract(sym, vax, dose_rule)) if as_joined_text
               else symptom_ranking.top_symptoms(sym, vax, dose_rule=dose_rule))
    stats = results.save_table(summary.summary_report(vax, data, dose_rule), "stats_vis", f"{out_dir}/stats_vis")
    top = results.save_table(ranking, "top_ades", f"{out_dir}/top_ades")
    stats_csv = results.export_csv(stats, f"{out_dir}/stats_vis.csv")
    top_csv = results.export_csv(top, f"{out_dir}/top_ades.csv")
    none = F.lit(None)
    a = stats_csv.select(
        F.lit("summary_report").alias("result"), "vax_manu", "vax_dose_series", "v_adminby",
        none.cast("string").alias("cleaned_symptoms"), "avg_onset", "std_onset", "avg_age",
        "std_age", "cases", none.cast("bigint").alias("symptom_count"), none.cast("int").alias("row"))
    b = top_csv.select(
        F.lit("top_symptoms").alias("result"), "vax_manu", "vax_dose_series",
        none.cast("string").alias("v_adminby"), "cleaned_symptoms",
        *[none.cast("double").alias(c) for c in ("avg_onset", "std_onset", "avg_age", "std_age")],
        none.cast("bigint").alias("cases"), "symptom_count", "row")
    return a.unionByName(b)
