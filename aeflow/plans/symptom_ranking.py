"""Symptom mentions per cohort, counted once per slot under one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.codes import dose_bucket
from aeflow.functions.text import normalise_term
from aeflow.operators.cleaning import filter_vaccine_type
from aeflow.operators.per_report import pick_per_report
from aeflow.operators.ranking import top_cohorts_per_term, top_terms_per_cohort
from aeflow.schemas import SYMPTOM_SLOTS


def report_cohorts(vaccines: DataFrame, dose_rule: str = "default",
                   vaccine_type: str = "COVID19") -> DataFrame:
    """Each report's cohort: manufacturer and bucketed dose of its first vaccine line.

    Reports whose first line lacks a manufacturer or dose are dropped.
    Output: ``vaers_id, vax_manu, vax_dose_series``.
    """
    first = pick_per_report(filter_vaccine_type(vaccines, vaccine_type))
    return (first.filter(F.col("vax_manu").isNotNull() & F.col("vax_dose_series").isNotNull())
            .select("vaers_id", "vax_manu", dose_bucket(dose_rule).alias("vax_dose_series")))


def symptom_mentions(symptoms: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per non-blank slot of each symptom line of a cohort's report.

    Several vaccine lines never multiply mentions: the cohort table has one
    row per report.  Terms are trimmed and lower-cased; a comma inside a
    term stays part of it.  Output: ``vax_manu, vax_dose_series,
    cleaned_symptoms``.
    """
    lines = symptoms.select("vaers_id", *SYMPTOM_SLOTS).join(cohorts, "vaers_id", "inner")
    terms = lines.select("vax_manu", "vax_dose_series",
                         F.explode(F.array(*[F.col(s) for s in SYMPTOM_SLOTS])).alias("t"))
    cleaned = terms.select("vax_manu", "vax_dose_series",
                           normalise_term("t").alias("cleaned_symptoms"))
    return cleaned.filter(F.col("cleaned_symptoms").isNotNull() & (F.col("cleaned_symptoms") != ""))


def symptom_counts(symptoms: DataFrame, vaccines: DataFrame, dose_rule: str = "default") -> DataFrame:
    """Mentions per (cohort, term), as ``symptom_count``.

    The count is a partial aggregate, so the shuffle carries at most one row
    per cohort and term from each task.
    """
    mentions = symptom_mentions(symptoms, report_cohorts(vaccines, dose_rule))
    return (mentions.groupBy("vax_manu", "vax_dose_series", "cleaned_symptoms")
            .agg(F.count(F.lit(1)).alias("symptom_count")))


def symptom_counts_global(symptoms: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Mentions per term across all cohorts, as ``count``."""
    mentions = symptom_mentions(symptoms, report_cohorts(vaccines))
    return mentions.groupBy("cleaned_symptoms").agg(F.count(F.lit(1)).alias("count"))


def top_symptoms(symptoms: DataFrame, vaccines: DataFrame, n: int = 10,
                 dose_rule: str = "default") -> DataFrame:
    """The n most reported terms per cohort, ranked 1..n without gaps.

    Ties break on the term in code-point order.  Output: ``vax_manu,
    vax_dose_series, cleaned_symptoms, symptom_count, row``.
    """
    return top_terms_per_cohort(symptom_counts(symptoms, vaccines, dose_rule), n)


def top_cohorts_per_symptom(symptoms: DataFrame, vaccines: DataFrame, n: int = 10) -> DataFrame:
    """For each term, the n cohorts that report it most."""
    return top_cohorts_per_term(symptom_counts(symptoms, vaccines), n)


def approx_top_symptoms(symptoms: DataFrame, vaccines: DataFrame, n: int = 10,
                        max_items_tracked: int = 10000) -> DataFrame:
    """Estimated n most reported terms per cohort from a frequent-items sketch.

    Each task folds its mentions into a bounded sketch per cohort
    (``approx_top_k``); only the sketches are shuffled and merged, so the
    cost does not grow with the number of distinct terms.  With
    ``max_items_tracked`` items, each estimate is within about
    3.5 / max_items_tracked of the cohort's mentions.
    Output: ``vax_manu, vax_dose_series, row, cleaned_symptoms, symptom_count``.
    """
    mentions = symptom_mentions(symptoms, report_cohorts(vaccines))
    top = (mentions.groupBy("vax_manu", "vax_dose_series")
           .agg(F.call_function("approx_top_k", F.col("cleaned_symptoms"), F.lit(n), F.lit(max_items_tracked)).alias("top")))
    items = top.select("vax_manu", "vax_dose_series", F.explode("top").alias("e")).select(
        "vax_manu", "vax_dose_series", F.col("e.item").alias("cleaned_symptoms"),
        F.col("e.count").cast("bigint").alias("symptom_count"))
    return top_terms_per_cohort(items, n).select(
        "vax_manu", "vax_dose_series", "row", "cleaned_symptoms", "symptom_count")
