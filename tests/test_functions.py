"""Column expressions on edge values."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeflow.functions import (
    bucket_dose, bucket_dose_strict, decode_site, format_number, mean_and_deviation,
    round_half_even, strip_empty_slots,
)


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_dose_rules(spark):
    df = one_column(spark, ["1", "4", "5", "6", "7+", "8", "UNK", None, " 2"])
    rows = df.select("v", bucket_dose("v").alias("d"), bucket_dose_strict("v").alias("s")).collect()
    default = {r.v: r.d for r in rows}
    strict = {r.v: r.s for r in rows}
    assert default == {"1": "1", "4": "4", "5": "5+", "6": "5+", "7+": "5+", "8": "8",
                       "UNK": "UNK", None: None, " 2": " 2"}
    assert strict == {"1": "1", "4": "4", "5": "5+", "6": "5+", "7+": "5+", "8": "5+",
                      "UNK": "5+", None: "5+", " 2": "5+"}


def test_decode_site_exact_match(spark):
    df = one_column(spark, ["PVT", "pvt", "UNK", "ZZZ", None, "WRK"])
    got = [r[0] for r in df.select(decode_site("v")).collect()]
    assert got == ["Private", "pvt", "Unknown", "ZZZ", None, "Workplace Clinic"]


def test_strip_empty_slots_is_non_overlapping(spark):
    df = one_column(spark, ["Chills, Headache, , , ", " , ,", "  ,,", "a ,b"])
    got = [r[0] for r in df.select(strip_empty_slots("v")).collect()]
    assert got == ["Chills, Headache, ", "", " ,", "ab"]


def test_round_half_even(spark):
    # Same results as NumPy's round(x, 2): 2.675 * 100 is exactly 267.5 in
    # double precision, so it rounds to the even 268.
    df = one_column(spark, [0.125, 2.675, 0.135, 1.005, None, 36500.0], "v double")
    got = [r[0] for r in df.select(round_half_even("v")).collect()]
    assert got == [0.12, 2.68, 0.14, 1.0, None, 36500.0]


def test_format_number_and_mean_text(spark):
    df = spark.createDataFrame([(45.3, 2.0), (36500.0, None)], "m double, s double")
    got = [tuple(r) for r in df.select(format_number("m"), mean_and_deviation("m", "s")).collect()]
    assert got == [("45.3", "45.3 ± 2.0"), ("36500.0", "36500.0")]


def test_no_python_in_expressions(spark):
    df = one_column(spark, ["5"]).select(bucket_dose("v"), decode_site("v"), strip_empty_slots("v"),
                                         F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
