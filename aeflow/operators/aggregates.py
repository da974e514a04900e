"""Grouped statistics and table profiles.

Every aggregate here is decomposable (sum, count, min, max, moments,
sketches), so Spark combines map-side before the shuffle and a hot group
key costs one partial row per task rather than all of its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.schemas import COHORT, SUMMARY_KEYS


def cohort_stats(extract: DataFrame, keys: Sequence[str] = SUMMARY_KEYS,
                 onset_names: tuple[str, str] = ("avg_onset", "std_onset")) -> DataFrame:
    """Mean and sample deviation of onset days and age, and cases, per group.

    A null key is a group of its own.  The deviation divides by n-1 and is
    null for a one-row group; ``cases`` counts rows with a report id, so a
    report with two vaccine lines counts twice.
    """
    avg_on, std_on = onset_names
    return extract.groupBy(*keys).agg(
        F.avg("numdays").alias(avg_on),
        F.stddev_samp("numdays").alias(std_on),
        F.avg("age_yrs").alias("avg_age"),
        F.stddev_samp("age_yrs").alias("std_age"),
        F.count("vaers_id").alias("cases"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-null value, with ``pos`` 1.. by count desc, value asc.

    The ranking window has no partition, but it runs over the already
    aggregated distinct values (one row per value of a code column).
    """
    from pyspark.sql import Window
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.desc("count"), F.asc(column))
    return counts.withColumn("pos", F.row_number().over(w))


def count_distinct(df: DataFrame, column: str) -> DataFrame:
    """Exact number of distinct non-null values, as one row ``n``."""
    return df.agg(F.count_distinct(column).alias("n"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column``, null included once."""
    return df.select(column).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, as one row ``n``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: name, stored type, non-null count and total rows.

    One pass: a single aggregate computes every non-null count; the result
    is unpivoted into one row per column.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__total"),
                    *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                 F.col(f"nn_{i}").alias("non_null"))
        for i, c in enumerate(cols)])
    return (counts.select(F.inline(rows), F.col("__total").alias("total"))
            .select("column_name", "data_type", "non_null", "total"))


def cases_breakdown(summary: DataFrame, dimensions: dict[str, str] | None = None) -> DataFrame:
    """Sum of cases per manufacturer and dimension value, for each dimension.

    ``dimensions`` maps a tag to a summary column; by default
    ``{'dose': 'vax_dose_series', 'site': 'v_adminby'}``.  Null values are
    groups of their own.  Output: ``dimension, vax_manu, value, cases``.
    """
    from functools import reduce
    dims = dimensions or {"dose": "vax_dose_series", "site": "v_adminby"}
    parts = [summary.groupBy("vax_manu", F.col(col).alias("value"))
             .agg(F.sum("cases").cast("bigint").alias("cases"))
             .select(F.lit(tag).alias("dimension"), "vax_manu", "value", "cases")
             for tag, col in dims.items()]
    return reduce(DataFrame.unionByName, parts)


def approx_distinct_reports(extract: DataFrame, keys: Sequence[str] = SUMMARY_KEYS,
                            lg_k: int = 14) -> DataFrame:
    """Exact cases and an estimated count of distinct reports per group.

    A HyperLogLog sketch per group (relative error about 1.04 / 2**(lg_k/2),
    0.8% at the default) is merged across tasks; while a group holds few
    ids the sketch keeps them as a list, so small counts are exact.
    """
    return extract.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cases"),
        F.hll_sketch_estimate(F.hll_sketch_agg("vaers_id", lg_k)).alias("reports"),
    )


def approx_quantiles(extract: DataFrame, keys: Sequence[str] = COHORT,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of onset days and age per group.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    n / accuracy) and always returns a value present in the group, so onset
    outliers do not drag the result as they drag a mean.
    """
    q = F.array(F.lit(0.5), F.lit(0.9))
    on = F.percentile_approx("numdays", q, accuracy)
    age = F.percentile_approx("age_yrs", q, accuracy)
    return (extract.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), on.alias("_on"), age.alias("_age"))
            .select(*keys, "n",
                    F.col("_on")[0].alias("med_onset"), F.col("_on")[1].alias("p90_onset"),
                    F.col("_age")[0].alias("med_age"), F.col("_age")[1].alias("p90_age")))


