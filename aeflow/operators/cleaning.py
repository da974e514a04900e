"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANALYSIS_VACCINE_COLUMNS = ("vaers_id", "year", "vax_type", "vax_manu", "vax_dose_series")


def project_columns(df: DataFrame, columns: Sequence[str] = ANALYSIS_VACCINE_COLUMNS) -> DataFrame:
    """Keep only ``columns``; the Parquet scan then reads only those."""
    return df.select(*columns)


def filter_vaccine_type(vaccines: DataFrame, vaccine_type: str = "COVID19") -> DataFrame:
    """Vaccine lines whose ``vax_type`` equals ``vaccine_type`` exactly.

    Case and spaces count: 'COVID19 ' does not match.  The equality is
    pushed into the Parquet scan.
    """
    return vaccines.filter(F.col("vax_type") == F.lit(vaccine_type))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null; empty strings are kept."""
    return df.dropna(how="any", subset=list(columns))
