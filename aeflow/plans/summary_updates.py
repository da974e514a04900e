"""Bring the summary up to date when some file years are replaced.

The summary is kept as partial results per pair of file years, that of the vaccine
line and that of the report line: counts, means and squared deviations, which can be
merged exactly.  A new release of a year only touches the pairs that hold this year;
all others are taken from what the last update left.  Partial results are tiny: one
row per summary group and pair of years.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.operators.releases import current_rows
from aeflow.plans.summary import summary_extract
from aeflow.schemas import SUMMARY_KEYS
from aeflow.session import new_work_dir
from aeflow.sources.results import snapshot

MEASURES = {"onset": "numdays", "age": "age_yrs"}


def summary_parts(vaccines: DataFrame, reports: DataFrame, dose_rule: str = "default") -> DataFrame:
    """Per pair of file years and summary group: ``cases``, and mean and squared deviation of each measure."""
    pairs = summary_extract(vaccines, reports, dose_rule, with_years=True)
    return pairs.groupBy("vaccine_year", "report_year", *SUMMARY_KEYS).agg(
        F.count("vaers_id").alias("cases"),
        *[F.avg(c).alias(f"avg_{name}") for name, c in MEASURES.items()],
        *[(F.var_pop(c) * F.count(c)).alias(f"squares_{name}") for name, c in MEASURES.items()])


def updated_parts(parts: DataFrame | None, years: list[int], vaccines: DataFrame, reports: DataFrame,
                  dose_rule: str = "default") -> DataFrame:
    """``parts`` after the rows of ``years`` were replaced in ``vaccines`` and ``reports``.

    Reads only lines that can belong to a pair with one of these years.
    """
    is_new = F.col("year").isin(years)
    new = summary_parts(vaccines.where(is_new), reports, dose_rule).unionByName(
        summary_parts(vaccines.where(~is_new), reports.where(is_new), dose_rule))
    if parts is None:
        return new
    return parts.where(~F.col("vaccine_year").isin(years) & ~F.col("report_year").isin(years)).unionByName(new)


def merged_summary(parts: DataFrame) -> DataFrame:
    """The summary that partial results add up to."""
    def deviation(name: str) -> Column:
        # Squares within each part, and those of the parts' means around the common mean.
        total = F.aggregate("parts", F.lit(0.0), lambda found, p: found + p[f"squares_{name}"]
                            + p["cases"] * F.pow(p[f"avg_{name}"] - F.col(f"avg_{name}"), F.lit(2.0)))
        return F.when(F.col("cases") > 1, F.sqrt(total / (F.col("cases") - 1))).alias(f"std_{name}")

    each = F.collect_list(F.struct("cases", *[f"{kind}_{m}" for kind in ("avg", "squares") for m in MEASURES]))
    means = [(F.sum(F.col(f"avg_{m}") * F.col("cases")) / F.sum("cases")).alias(f"avg_{m}") for m in MEASURES]
    merged = parts.groupBy(*SUMMARY_KEYS).agg(each.alias("parts"), *means, F.sum("cases").alias("cases"))
    return merged.select(*SUMMARY_KEYS, "avg_onset", deviation("onset"), "avg_age", deviation("age"), "cases")


def summary_after_each_release(vaccines: DataFrame, reports: DataFrame) -> DataFrame:
    """The whole summary after every release, each brought up to date from the one before.

    ``vaccines`` and ``reports`` hold the lines of all releases; a release's lines
    replace those that their table held of the same file year.  Partial results are
    stored after each release.  Output: ``released_at`` and the summary's columns.
    """
    # One row per release and file year.
    releases = (vaccines.select("released_at", "year").union(reports.select("released_at", "year"))
                .groupBy("released_at").agg(F.collect_set("year").alias("years")).orderBy("released_at"))
    folder, parts, found = new_work_dir(vaccines.sparkSession, "summary-parts"), None, []
    for i, row in enumerate(releases.withColumn("text", F.col("released_at").cast("string")).collect()):
        released_at = F.lit(row.text).cast("timestamp")
        held = [current_rows(table.where(F.col("released_at") <= released_at)) for table in (vaccines, reports)]
        parts = snapshot(updated_parts(parts, row.years, *held), f"{folder}/{i}")
        found.append(merged_summary(parts).select(released_at.alias("released_at"), "*"))
    return reduce(DataFrame.unionByName, found)
