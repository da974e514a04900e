"""Sorted views, positions and single-row picks.

Each sort that feeds a limit is planned as a top-k (each task keeps its k
best rows); a full sort is a range-partitioned shuffle.  Positions come from
``row_number`` over the sort order, computed on already small inputs (the
summary has one row per group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.schemas import SUMMARY_KEYS

# Display orders of the dashboard: doses, then manufacturers.
DOSE_ORDER = ("1", "2", "3", "4", "5+", "UNK")
MANUFACTURER_ORDER = ("MODERNA", "PFIZER\\BIONTECH", "JANSSEN", "UNKNOWN MANUFACTURER")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add a 1-based position in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def peak_group(summary: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """The whole row with the most cases; ties to the smallest keys, nulls last."""
    order = [F.desc("cases")] + [F.asc_nulls_last(k) for k in keys]
    return summary.orderBy(*order).limit(1)


def listed_order(column: str, values: Sequence[str]) -> list[Column]:
    """Sort keys placing listed values first in list order, then the rest.

    Unlisted values (null included) follow, ascending with null last.
    ``array_position`` gives 0 for an unlisted value, which is mapped past
    the end of the list.
    """
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), F.col(column))
    rank = F.when(pos == 0, F.lit(len(values) + 1)).otherwise(pos)
    rank = F.coalesce(rank, F.lit(len(values) + 1))
    return [rank.asc(), F.asc_nulls_last(column)]


def category_order(summary: DataFrame, dose_order: Sequence[str] = DOSE_ORDER,
                   manufacturer_order: Sequence[str] = MANUFACTURER_ORDER) -> DataFrame:
    """The summary in dashboard order: manufacturer list, dose list, then site."""
    order = (listed_order("vax_manu", manufacturer_order)
             + listed_order("vax_dose_series", dose_order)
             + [F.asc_nulls_last("v_adminby")])
    return with_position(summary, order)


def multi_sort(df: DataFrame, specs: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by (column, ascending) pairs, nulls last in every key; add ``pos``."""
    order = [F.asc_nulls_last(c) if asc else F.desc_nulls_last(c) for c, asc in specs]
    return with_position(df, order)


def preview_rows(df: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in key order, with a 1-based ``pos``.

    Planned as a top-k: each task keeps its n smallest rows.
    """
    order = [F.asc_nulls_last(k) for k in keys]
    return with_position(df.orderBy(*order).limit(n), order)


def row_at(df: DataFrame, keys: Sequence[str], i: int) -> DataFrame:
    """The row at zero-based position ``i`` in key order; empty past the end."""
    order = [F.asc_nulls_last(k) for k in keys]
    return df.orderBy(*order).offset(i).limit(1)
