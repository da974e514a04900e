"""Dates as release files write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(c: str | Column) -> Column:
    """The day that ``MM/DD/YYYY`` names; null for text of another form or without a real calendar day."""
    c = F.col(c) if isinstance(c, str) else c
    written = F.when(c.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), c)
    return F.try_to_timestamp(written, F.lit("MM/dd/yyyy")).cast("date")
