"""Bound SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUIRED_TABLES = ("data", "vax", "symptoms")


def require_tables(spark: SparkSession, names=REQUIRED_TABLES) -> None:
    """Fail naming each of ``names`` that the catalog lacks; extra tables are fine."""
    missing = [n for n in names if not spark.catalog.tableExists(n)]
    if missing:
        raise LookupError(f"missing tables: {', '.join(missing)}")


def sql_over_tables(spark: SparkSession, query: str, params: dict) -> DataFrame:
    """Run ``query`` with bound parameters after checking the three tables exist.

    Values are bound, never spliced into the text, so 'PFIZER\\BIONTECH'
    keeps its backslash.
    """
    require_tables(spark)
    return spark.sql(query, args=params)
