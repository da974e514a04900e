"""Rounding and formatting of summary measures for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even in double, unscale.

    ``rint`` rounds the scaled double half to even, so 0.125 gives 0.12 and
    2.675 gives 2.68 (2.675 * 100 is exactly 267.5 in double precision), as
    NumPy and pandas round.  Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def format_number(c: str | Column) -> Column:
    """Shortest decimal text of a double, such as '45.3', '2.0' or '36500.0'.

    Spark's double-to-string cast prints the shortest round-tripping digits
    and switches to scientific notation only outside [1e-3, 1e7).
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def mean_and_deviation(mean: str | Column, std: str | Column, sep: str = " ± ") -> Column:
    """'mean ± deviation', or the mean alone when the deviation is null."""
    m = format_number(mean)
    s = format_number(std)
    return F.when(s.isNull(), m).otherwise(F.concat(m, F.lit(sep), s))
