"""Per-report symptom strings and the counting that splits them again.

The stored analysis keeps, per report, its symptom slots joined into one
comma-separated string (``all_symptoms``).  The ranking counted "the way the
string reads" joins a whole cohort's strings, deletes every ' ,' pair,
lower-cases and splits on ','.  ``top_symptoms_compat`` reproduces those
counts exactly while working per report, so no cohort string is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeflow.functions.codes import dose_bucket
from aeflow.functions.text import SLOT_SEPARATOR, strip_empty_slots
from aeflow.operators.cleaning import filter_vaccine_type
from aeflow.operators.joins import semi_join_vaccine
from aeflow.operators.per_report import cohort_per_report, concat_slots_per_report
from aeflow.operators.ranking import top_terms_per_cohort
from aeflow.schemas import COHORT, SYMPTOM_SLOTS

SLOT_COLUMNS = [f"slot{i}" for i in range(1, 6)]


def _all_symptoms():
    return F.concat_ws(SLOT_SEPARATOR, *[F.col(c) for c in SLOT_COLUMNS])


def symptom_extract(symptoms: DataFrame, vaccines: DataFrame, dose_rule: str = "default",
                    vaccine_type: str = "COVID19") -> DataFrame:
    """One symptom string per report with a vaccine line of the type: the ade table.

    The string is what joining every (symptom line, vaccine line) pair of
    the report gives: per slot, the pairs' values in symptom-line then
    vaccine-line order joined with ', ', then the five slots joined with
    ', '.  With m vaccine lines each symptom value simply appears m times
    in a row, so the pairs are never materialised: each symptom line is
    joined to one per-report row holding m and the cohort, and the value is
    repeated in place.  The join and the grouping share the report-id
    partitioning, so there is one shuffle per side.

    Cohort: manufacturer and bucketed dose of the first vaccine line by
    ``(year, line_no)``; reports where either is null are dropped.
    Output: ``vaers_id, year, vax_manu, vax_dose_series, all_symptoms``.
    """
    per_report = cohort_per_report(filter_vaccine_type(vaccines, vaccine_type)).filter(
        F.col("vax_manu").isNotNull() & F.col("vax_dose_series").isNotNull())
    lines = symptoms.select("vaers_id", "year", "line_no", *SYMPTOM_SLOTS).join(
        per_report, "vaers_id", "inner")
    per = concat_slots_per_report(
        lines, repeat="n_vax",
        extra=[F.any_value("vax_manu").alias("vax_manu"),
               F.any_value("vax_dose_series").alias("vax_dose_series")])
    return per.select("vaers_id", "year", "vax_manu",
                      dose_bucket(dose_rule).alias("vax_dose_series"),
                      _all_symptoms().alias("all_symptoms"))


def report_symptom_list(symptoms: DataFrame, vaccines: DataFrame,
                        vaccine_type: str = "COVID19") -> DataFrame:
    """One symptom string per report with any vaccine line of the type, no cohort.

    The report's lines are ordered by ``(year, line_no)``; the number of
    vaccine lines does not matter.  Output: ``vaers_id, year, all_symptoms``.
    """
    lines = semi_join_vaccine(symptoms, filter_vaccine_type(vaccines, vaccine_type))
    per = concat_slots_per_report(lines)
    return per.select("vaers_id", "year", _all_symptoms().alias("all_symptoms"))


def strip_report_slots(extract: DataFrame) -> DataFrame:
    """Each report's string with every ' ,' pair deleted, as ``cleaned``."""
    return extract.select("vaers_id", strip_empty_slots("all_symptoms").alias("cleaned"))


def explode_terms(extract: DataFrame) -> DataFrame:
    """Lower-cased pieces of each report's string split on every ',', untrimmed.

    Output: ``vaers_id, pos`` (1-based) ``, piece``; c commas give c+1 rows.
    """
    pieces = F.split(F.lower(F.col("all_symptoms")), ",", -1)
    return (extract.select("vaers_id", F.posexplode(pieces).alias("p", "piece"))
            .select("vaers_id", (F.col("p") + 1).cast("int").alias("pos"), "piece"))


def concat_per_cohort(extract: DataFrame) -> DataFrame:
    """All of a cohort's strings joined with ',' in ascending report id.

    The value grows with the cohort without bound and is assembled in one
    task per cohort; it serves inspection of small cohorts.  Counting terms
    the way this string reads is done by ``top_symptoms_compat``, which
    never builds it.
    """
    joined = F.expr("listagg(all_symptoms, ',') WITHIN GROUP (ORDER BY vaers_id)")
    return extract.groupBy(*COHORT).agg(joined.alias("symptoms"))


def compat_piece_counts(extract: DataFrame, bucket_width: int = 1 << 18) -> DataFrame:
    """Counts of the pieces of each cohort's joined, stripped, split string.

    Reading the cohort string ``a1 + ',' + a2 + ... + an`` after deleting
    ' ,' pairs: a pair never spans two reports except a report's trailing
    space with the separator that follows it, so report i contributes
    ``t_i = strip(a_i + ',')`` (the last report: ``strip(a_n)``).  Splitting
    ``t_i`` on ',' gives pieces; those strictly inside are whole terms.  A
    report's first piece is glued to the text carried from before it, and
    its last piece is carried on.  A report without a comma in ``t_i``
    carries all of its text through.

    Carries are resolved without ordering a whole cohort in one task: each
    report finds the nearest earlier report that has a comma ("opener") by
    a running maximum, computed within buckets of ``bucket_width`` ids and
    then across the much smaller per-bucket table.  Every opener starts one
    glued piece: its last piece, then the full text of the comma-less
    reports after it, then the first piece of the next report with a comma.
    Output: ``vax_manu, vax_dose_series, cleaned_symptoms, symptom_count``.
    """
    ext = extract.select("vaers_id", *COHORT, "all_symptoms")
    last = ext.groupBy(*COHORT).agg(F.max("vaers_id").alias("_last_id"))
    e = ext.join(last, list(COHORT), "inner")
    text = F.when(F.col("vaers_id") == F.col("_last_id"), F.col("all_symptoms")).otherwise(
        F.concat(F.col("all_symptoms"), F.lit(",")))
    parts = e.select(
        "vaers_id", *COHORT,
        F.split(F.lower(strip_empty_slots(text)), ",", -1).alias("p"),
        F.floor(F.col("vaers_id") / F.lit(bucket_width)).alias("_b"),
    ).withColumn("_r", F.size("p"))

    # Whole pieces strictly inside each report's text.
    inner = parts.filter(F.col("_r") >= 3).select(
        *COHORT, F.explode(F.slice("p", 2, F.col("_r") - 2)).alias("cleaned_symptoms"))

    # Nearest earlier report with a comma, within the cohort.
    opener_id = F.when(F.col("_r") >= 2, F.col("vaers_id"))
    before = Window.unboundedPreceding
    in_bucket = Window.partitionBy(*COHORT, "_b").orderBy("vaers_id").rowsBetween(before, -1)
    marked = parts.withColumn("_prev_in_bucket", F.max(opener_id).over(in_bucket))
    buckets = parts.groupBy(*COHORT, "_b").agg(F.max(opener_id).alias("_bucket_max"))
    across = Window.partitionBy(*COHORT).orderBy("_b").rowsBetween(before, -1)
    buckets = buckets.withColumn("_prev_bucket", F.max("_bucket_max").over(across)).drop("_bucket_max")
    marked = marked.join(buckets, [*COHORT, "_b"], "inner").withColumn(
        "_prev", F.coalesce("_prev_in_bucket", "_prev_bucket"))

    # Each report's first piece (whole text if comma-less) joins the group of
    # its opener; each report with a comma opens its own group with its last piece.
    heads = marked.select(*COHORT, F.col("_prev").alias("_g"), "vaers_id",
                          F.col("p")[0].alias("_t"))
    tails = marked.filter(F.col("_r") >= 2).select(
        *COHORT, F.col("vaers_id").alias("_g"), "vaers_id",
        F.element_at("p", -1).alias("_t"))
    glued = (heads.unionByName(tails).groupBy(*COHORT, "_g")
             .agg(F.expr("listagg(_t, '') WITHIN GROUP (ORDER BY vaers_id)").alias("cleaned_symptoms"))
             .select(*COHORT, "cleaned_symptoms"))

    return (inner.unionByName(glued).groupBy(*COHORT, "cleaned_symptoms")
            .agg(F.count(F.lit(1)).alias("symptom_count")))


def top_symptoms_compat(extract: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent pieces per cohort, counted as the joined string reads.

    Pieces keep leading spaces; a lone ' ' and '' are pieces of their own
    and a term holding a comma is split.  Ranked by count descending, then
    piece in code-point order.
    """
    return top_terms_per_cohort(compat_piece_counts(extract), n)
