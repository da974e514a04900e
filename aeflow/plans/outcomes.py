"""Serious outcomes: how often a cohort's reports tell of them, and which new reports may prove serious."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeflow.plans.signals import report_terms
from aeflow.plans.symptom_ranking import report_cohorts
from aeflow.sources.results import snapshot

OUTCOMES = ("died", "l_threat", "hospital", "disable")
TRAIT_SLOTS = 1 << 16
"""Traits of a report are hashed into this many model weights."""
PENALTY = 3e-3
"""At this weight penalty 25,000 reports of uninformative traits score within 1 % of their average risk."""


def serious_outcomes(reports: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Reports per cohort with each serious outcome, with any of them, and their share.

    A report counts once, whatever its number of lines; an outcome holds if any
    line says exactly 'Y'.  Cohorts without serious reports stay, with zeros.
    """
    told = reports.groupBy("vaers_id").agg(
        *[F.coalesce(F.bool_or(F.col(c) == "Y"), F.lit(False)).alias(c) for c in OUTCOMES])
    any_told = F.greatest(*OUTCOMES)
    return (report_cohorts(vaccines).join(told, "vaers_id")
            .groupBy("vax_manu", "vax_dose_series")
            .agg(F.count("*").alias("reports"), *[F.count_if(F.col(c)).alias(c) for c in OUTCOMES],
                 F.count_if(any_told).alias("serious"))
            .withColumn("serious_share", F.col("serious") / F.col("reports")))


def report_traits(reports: DataFrame, vaccines: DataFrame, symptoms: DataFrame) -> DataFrame:
    """(vaers_id, year, serious, traits): what is known of each report apart from its outcome.

    Traits are words such as ``term=chills``, ``sex=F`` or ``age=4`` (age in tens
    of years).  ``year`` is the latest file year of the report's lines.
    """
    def trait(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("")))

    serious = F.greatest(*[F.coalesce(F.col(c) == "Y", F.lit(False)) for c in OUTCOMES])
    told = reports.select("vaers_id", "year", serious.alias("serious"), F.array(
        trait("sex", F.col("sex")), trait("age", F.floor(F.col("age_yrs") / 10)),
        trait("site", F.col("v_adminby"))).alias("traits"))
    given = vaccines.select("vaers_id", F.array(
        trait("type", F.col("vax_type")), trait("maker", F.col("vax_manu")),
        trait("dose", F.col("vax_dose_series"))).alias("traits"))
    named = report_terms(symptoms).select("vaers_id", F.array(trait("term", F.col("cleaned_symptoms"))).alias("traits"))
    lines = told.unionByName(given, allowMissingColumns=True).unionByName(named, allowMissingColumns=True)
    return (lines.select("vaers_id", "year", "serious", F.explode("traits").alias("trait"))
            .groupBy("vaers_id").agg(F.max("year").alias("year"), F.bool_or("serious").alias("serious"),
                                     F.array_sort(F.collect_set("trait")).alias("traits"))
            .where("year is not null"))


def outcome_risk(reports: DataFrame, vaccines: DataFrame, symptoms: DataFrame, work_dir: str) -> DataFrame:
    """How likely each report of the latest year is to be serious, judged by all earlier years.

    A logistic regression over the report's traits.  Its penalty acts on weights as they are, so a
    rare trait needs much evidence to count and one that tells nothing stays near zero.  ``risk``
    is null if there are no earlier reports.  The traits are written to ``work_dir`` once, as
    fitting reads them many times.  Output: ``vaers_id, serious, risk``.
    """
    known = snapshot(report_traits(reports, vaccines, symptoms), work_dir)
    latest = known.agg(F.max("year")).first()[0]
    scored, earlier = known.where(F.col("year") == latest), known.where(F.col("year") < latest)
    if latest is None or earlier.isEmpty():
        return scored.select("vaers_id", "serious", F.lit(None).cast("double").alias("risk"))
    slots = HashingTF(numFeatures=TRAIT_SLOTS, binary=True, inputCol="traits", outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=PENALTY, standardization=False, maxIter=50)
    model = learner.fit(slots.transform(earlier.withColumn("label", F.col("serious").cast("double"))))
    return model.transform(slots.transform(scored)).select(
        "vaers_id", "serious", vector_to_array("probability")[1].alias("risk"))
