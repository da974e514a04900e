"""Dose buckets and administration-site names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Administration-site codes of the report form (v_adminby) and their names.
SITE_NAMES = {
    "PVT": "Private",
    "PHM": "Pharmacy",
    "MIL": "Military",
    "OTH": "Other",
    "PUB": "Public",
    "WRK": "Workplace Clinic",
    "UNK": "Unknown",
    "SEN": "Nursing Home",
    "SCH": "School",
}

# Doses that the default rule groups as "5+".
HIGH_DOSES = ("5", "6", "7+")
# Doses that the strict rule keeps; every other value becomes "5+".
LOW_DOSES = ("1", "2", "3", "4")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_dose(c: str | Column = "vax_dose_series") -> Column:
    """Default rule: '5', '6' and '7+' become '5+'; 'UNK', null and others stay."""
    c = _col(c)
    return F.when(c.isin(*HIGH_DOSES), F.lit("5+")).otherwise(c)


def bucket_dose_strict(c: str | Column = "vax_dose_series") -> Column:
    """Strict rule: '1' to '4' stay; anything else, 'UNK' and null included, is '5+'."""
    c = _col(c)
    return F.when(c.isin(*LOW_DOSES), c).otherwise(F.lit("5+"))


def dose_bucket(rule: str, c: str | Column = "vax_dose_series") -> Column:
    """The bucket expression for a named rule: ``"default"`` or ``"strict"``."""
    if rule == "default":
        return bucket_dose(c)
    if rule == "strict":
        return bucket_dose_strict(c)
    raise ValueError(f"unknown dose rule {rule!r}; use 'default' or 'strict'")


def decode_site(c: str | Column = "v_adminby", names: dict[str, str] | None = None) -> Column:
    """Replace site codes by their names; other values and null pass through.

    Matching is exact and case-sensitive.
    """
    c = _col(c)
    names = SITE_NAMES if names is None else names
    expr = None
    for code, name in names.items():
        expr = (F.when(c == code, F.lit(name)) if expr is None
                else expr.when(c == code, F.lit(name)))
    return c if expr is None else expr.otherwise(c)
