"""Load the source tables (one Parquet dataset per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aeflow import schemas
from aeflow.operators.releases import current_rows


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``.

    Parquet keeps the scan columnar: filters on ``year``, ``released_at`` or
    ``vax_type`` are pushed into the reader and only the referenced columns
    are decoded.  ``released_at`` is a timestamp, also where the files hold one
    without a time zone.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if dict(df.dtypes).get("released_at") == "timestamp_ntz":
        df = df.withColumn("released_at", df.released_at.cast("timestamp"))
    return df


@dataclass(frozen=True)
class SourceTables:
    """The three release tables, either all rows or only current rows."""

    reports: DataFrame
    vaccines: DataFrame
    symptoms: DataFrame


def load_sources(spark: SparkSession, tables_dir: str) -> SourceTables:
    """All release rows of the three tables, as delivered."""
    return SourceTables(
        reports=read_table(spark, tables_dir, schemas.REPORTS),
        vaccines=read_table(spark, tables_dir, schemas.VACCINES),
        symptoms=read_table(spark, tables_dir, schemas.SYMPTOMS),
    )


def load_current(spark: SparkSession, tables_dir: str) -> SourceTables:
    """The current rows of each table: per file year, its latest release."""
    src = load_sources(spark, tables_dir)
    return SourceTables(
        reports=current_rows(src.reports),
        vaccines=current_rows(src.vaccines),
        symptoms=current_rows(src.symptoms),
    )
