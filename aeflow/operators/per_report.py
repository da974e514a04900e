"""Per-report reductions: one row per report id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.functions.text import SLOT_SEPARATOR
from aeflow.schemas import SYMPTOM_SLOTS


def pick_per_report(covid: DataFrame) -> DataFrame:
    """The first vaccine line of each report by ``(year, line_no)``.

    ``min`` over a struct orders by its fields in turn, so this is a
    partial aggregate: each task keeps one candidate per id before the
    shuffle, which also bounds the work for a hot id.
    Output: ``vaers_id, year, line_no, vax_manu, vax_dose_series``.
    """
    first = F.min(F.struct("year", "line_no", "vax_manu", "vax_dose_series")).alias("f")
    return (covid.groupBy("vaers_id").agg(first)
            .select("vaers_id", "f.year", "f.line_no", "f.vax_manu", "f.vax_dose_series"))


def cohort_per_report(covid: DataFrame) -> DataFrame:
    """First vaccine line's cohort and the number of vaccine lines per report.

    Output: ``vaers_id, vax_manu, vax_dose_series, n_vax`` (dose as stored).
    """
    first = F.min(F.struct("year", "line_no", "vax_manu", "vax_dose_series")).alias("f")
    return (covid.groupBy("vaers_id").agg(first, F.count(F.lit(1)).alias("n_vax"))
            .select("vaers_id", "f.vax_manu", "f.vax_dose_series", "n_vax"))


def ordered_join(column: str, order_by: str = "year, line_no") -> Column:
    """Values of ``column`` within a group joined with ', ' in ``order_by`` order.

    ``listagg ... WITHIN GROUP`` sorts inside the aggregate; identical
    repeated lines tie on the order keys and give the same text either way.
    """
    return F.expr(f"listagg({column}, '{SLOT_SEPARATOR}') WITHIN GROUP (ORDER BY {order_by})")


def slot_values(repeat: str | None = None) -> dict[str, Column]:
    """The five slot values of a line, null read as '', keyed ``_symptom1`` ...

    With ``repeat`` (a column holding a count m) each value is written m
    times, as it appears once per pairing with m vaccine lines.
    """
    out = {}
    for slot in SYMPTOM_SLOTS:
        v = F.coalesce(F.col(slot), F.lit(""))
        if repeat is not None:
            v = F.array_join(F.array_repeat(v, F.col(repeat).cast("int")), SLOT_SEPARATOR)
        out[f"_{slot}"] = v
    return out


def concat_slots_per_report(symptoms: DataFrame, repeat: str | None = None,
                            extra: list[Column] | None = None) -> DataFrame:
    """Per report id, each slot's values across its lines joined with ', '.

    Lines are ordered by ``(year, line_no)``.  Output: ``vaers_id, year``
    (of the first line), ``slot1`` to ``slot5`` and any ``extra``
    aggregates over the input's columns.
    """
    lines = symptoms.withColumns(slot_values(repeat))
    aggs = [F.min(F.struct("year", "line_no")).getField("year").alias("year")]
    for i, slot in enumerate(SYMPTOM_SLOTS, start=1):
        aggs.append(ordered_join(f"_{slot}").alias(f"slot{i}"))
    aggs.extend(extra or [])
    return lines.groupBy("vaers_id").agg(*aggs)


def concat_per_report(symptoms: DataFrame) -> DataFrame:
    """Each report's slot values joined across its lines; duplicates and empties kept.

    Output: ``vaers_id, slot1 .. slot5``.
    """
    return concat_slots_per_report(symptoms).select(
        "vaers_id", *[f"slot{i}" for i in range(1, 6)])
