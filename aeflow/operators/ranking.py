"""Top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "row") -> DataFrame:
    """Number rows within each group by ``order`` (1, 2, ... without gaps); keep rank <= n.

    Spark plans ``row_number() <= n`` as a window group limit that already
    trims each group to n rows before the shuffle, so the shuffle carries at
    most n rows per group and task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def top_terms_per_cohort(counts: DataFrame, n: int = 10,
                         cohort: Sequence[str] = ("vax_manu", "vax_dose_series"),
                         term: str = "cleaned_symptoms") -> DataFrame:
    """The n most counted terms per cohort, ties broken by term ascending."""
    return top_n_per_group(counts, cohort, [F.desc("symptom_count"), F.asc(term)], n)


def top_cohorts_per_term(counts: DataFrame, n: int = 10,
                         term: str = "cleaned_symptoms") -> DataFrame:
    """For each term, the n cohorts reporting it most.

    Ties go to the smaller manufacturer, then dose (nulls last).
    Output: ``cleaned_symptoms, n, vax_manu, vax_dose_series``.
    """
    ranked = top_n_per_group(
        counts, [term],
        [F.desc("symptom_count"), F.asc_nulls_last("vax_manu"),
         F.asc_nulls_last("vax_dose_series")], n, rank_name="n")
    return ranked.select(term, "n", "vax_manu", "vax_dose_series")
