"""Views of the saved results that the dashboard shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.display import mean_and_deviation, round_half_even
from aeflow.operators.ordering import peak_group

# Column labels of the summary table as the dashboard displays them.
DISPLAY_LABELS = {
    "vax_manu": "Manufacturer",
    "cases": "Number of Cases",
    "vax_dose_series": "Dose Number",
    "v_adminby": "Administration Location",
    "avg_onset": "Average Onset (Days)",
    "avg_age": "Average Age (Years)",
    "std_onset": "Standard Deviation of Onset (Days)",
    "std_age": "Standard Deviation of Age (Years)",
}

MEASURES = ("avg_onset", "std_onset", "avg_age", "std_age")


def round_measures(summary: DataFrame, digits: int = 2) -> DataFrame:
    """Every double column rounded half to even to ``digits`` decimals."""
    doubles = {c for c, t in summary.dtypes if t == "double"}
    return summary.select(*[round_half_even(c, digits).alias(c) if c in doubles else F.col(c)
                            for c in summary.columns])


def format_headline(rounded: DataFrame) -> DataFrame:
    """Display text per summary row: cohort title and 'mean ± deviation' texts.

    ``title`` is null when the manufacturer or dose is null.
    """
    return rounded.select(
        "vax_manu", "vax_dose_series", "v_adminby",
        F.concat(F.col("vax_manu"), F.lit(", Dose: "), F.col("vax_dose_series")).alias("title"),
        mean_and_deviation("avg_age", "std_age").alias("age_text"),
        mean_and_deviation("avg_onset", "std_onset").alias("onset_text"),
    )


def dashboard_headline(summary: DataFrame) -> DataFrame:
    """The headline card: the group with the most cases, rounded and formatted."""
    peak = round_measures(peak_group(summary))
    return peak.select(
        F.concat(F.col("vax_manu"), F.lit(", Dose: "), F.col("vax_dose_series")).alias("title"),
        "v_adminby",
        mean_and_deviation("avg_age", "std_age").alias("age_text"),
        mean_and_deviation("avg_onset", "std_onset").alias("onset_text"),
        "vax_manu", "vax_dose_series", "cases", "avg_age", "std_age", "avg_onset", "std_onset",
    )


def display_labels(summary: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Rename the summary's columns to their display labels."""
    return summary.withColumnsRenamed(labels or DISPLAY_LABELS)


def cohort_slice(summary: DataFrame, manufacturer: str, dose: str) -> DataFrame:
    """Summary rows of one manufacturer and dose (exact match; null never matches)."""
    return summary.filter((F.col("vax_manu") == F.lit(manufacturer))
                          & (F.col("vax_dose_series") == F.lit(dose)))


def ranked_symptom_slice(ranking: DataFrame, manufacturer: str, dose: str) -> DataFrame:
    """One cohort's ranked terms for display: ``pos, Symptom, Count``."""
    return (ranking.filter((F.col("vax_manu") == F.lit(manufacturer))
                           & (F.col("vax_dose_series") == F.lit(dose)))
            .select(F.col("row").cast("int").alias("pos"),
                    F.col("cleaned_symptoms").alias("Symptom"),
                    F.col("symptom_count").alias("Count")))
