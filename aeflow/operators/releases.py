"""Merging releases: a later release of a file year replaces the earlier one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_release_per_year(df: DataFrame) -> DataFrame:
    """One row per file year with the greatest ``released_at`` of that year.

    A partial aggregate over two narrow columns; the result has one row per
    file year, so its size is bounded by the number of years, not the data.
    """
    return df.groupBy("year").agg(F.max("released_at").alias("released_at"))


def current_rows(df: DataFrame) -> DataFrame:
    """Rows of the latest release of each file year.

    This is the upsert that storing a release performs: a release of a year
    replaces every earlier row of that year.  Repeated identical rows stay
    repeated.  The per-year maxima are broadcast (one row per year), so the
    filter is a map-side semi join and the large table is never shuffled.
    """
    latest = latest_release_per_year(df)
    return df.join(F.broadcast(latest), on=["year", "released_at"], how="left_semi")


def latest_release_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Current rows of several tables, tagged by table name.

    Output: ``table_name, vaers_id, year, released_at, line_no`` (``line_no``
    is null for tables without line numbers, such as reports).
    """
    parts = []
    for name, df in tables.items():
        cur = current_rows(df)
        line_no = F.col("line_no") if "line_no" in df.columns else F.lit(None).cast("bigint")
        parts.append(cur.select(
            F.lit(name).alias("table_name"), "vaers_id", "year", "released_at",
            line_no.alias("line_no")))
    return reduce(DataFrame.unionByName, parts)


def release_changes(tables: dict[str, DataFrame]) -> DataFrame:
    """Reports that the latest release of a year added, removed or changed.

    Compares the two latest releases of each file year by each report's distinct
    lines, whatever their order.  ``changed_columns`` names the columns whose
    values differ, in ascending order; it is null for added and removed reports.
    Output: ``table_name, year, vaers_id, change, changed_columns``.
    """
    return reduce(DataFrame.unionByName, [
        _changed_reports(df).select(F.lit(name).alias("table_name"), "year", "vaers_id", "change", "changed_columns")
        for name, df in tables.items()])


def _changed_reports(df: DataFrame) -> DataFrame:
    columns = sorted(set(df.columns) - {"vaers_id", "year", "released_at", "line_no"})
    # One row per file year and release, so small enough to broadcast.
    releases = df.groupBy("year").agg(F.sort_array(F.collect_set("released_at"), asc=False).alias("times"))
    last_two = releases.where(F.size("times") > 1).select(
        "year", F.posexplode(F.slice("times", 1, 2)).alias("age", "released_at"))
    # Hashes stand for values, so long narratives are not shuffled; a null has a hash of its own.
    cells = F.array(*[F.xxhash64(c) for c in columns])
    lines = df.join(F.broadcast(last_two), ["year", "released_at"]).groupBy("year", "vaers_id").agg(
        F.collect_set(F.when(F.col("age") == 0, cells)).alias("new"),
        F.collect_set(F.when(F.col("age") == 1, cells)).alias("old"))

    def values(side: str, i: int) -> Column:
        return F.array_sort(F.array_distinct(F.transform(side, lambda line: line[i])))

    differing = F.concat_ws(",", *[F.when(values("new", i) != values("old", i), F.lit(c))
                                   for i, c in enumerate(columns)])
    change = (F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").otherwise("changed"))
    return (lines.where(F.array_sort("new") != F.array_sort("old")).withColumn("change", change)
            .withColumn("changed_columns", F.when(F.col("change") == "changed", differing)))
