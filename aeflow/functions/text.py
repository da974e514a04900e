"""Symptom text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeflow.schemas import SYMPTOM_SLOTS

SLOT_SEPARATOR = ", "
EMPTY_SLOT_PAIR = " ,"


def coalesce_concat(*slots: str | Column, sep: str = SLOT_SEPARATOR) -> Column:
    """Join values with ``sep``, reading null as '' so an empty slot keeps its separator.

    ``concat_ws`` alone would skip nulls and so lose the separator.
    """
    cols = slots or SYMPTOM_SLOTS
    return F.concat_ws(sep, *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
                              for c in cols])


def strip_empty_slots(c: str | Column) -> Column:
    """Delete every ' ,' pair, scanning left to right without overlap.

    Plain substring replacement does exactly that: it never rescans text it
    has produced, so ' , ,' loses both pairs and '  ,,' keeps ' ,'.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(c, F.lit(EMPTY_SLOT_PAIR), F.lit(""))


def normalise_term(c: str | Column) -> Column:
    """A symptom term trimmed of surrounding white space and lower-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
