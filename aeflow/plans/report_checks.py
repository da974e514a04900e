"""Reports that distort the figures: fields that contradict each other, and cases reported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.dates import calendar_day
from aeflow.operators.components import connected_components
from aeflow.plans.signals import report_terms

FIRST_COVID_VACCINE_YEAR = 2020
CASE_FIELDS = ("sex", "age_yrs", "vax_date", "onset_date")


def contradictory_reports(reports: DataFrame, vaccines: DataFrame, symptoms: DataFrame) -> DataFrame:
    """(vaers_id, problem) for each kind of contradiction that a report shows.

    - ``order``: onset before vaccination, or either after the report was received
    - ``interval``: ``numdays`` is not the number of days from vaccination to onset
    - ``age``: the two ages differ by a year or more
    - ``early``: a COVID-19 vaccine given before there was one
    - ``no_report``: vaccine or symptom lines without a report line

    Missing values and dates that name no real day contradict nothing.  The lines
    of all three tables meet in one grouping, reduced before the shuffle.
    """
    days = reports.select("vaers_id", "numdays", "age_yrs", "cage_yr", *[
        calendar_day(c).alias(c) for c in ("vax_date", "onset_date", "recvdate")])
    told = days.selectExpr(
        "vaers_id", "true as reported", "false as covid",
        "onset_date < vax_date or vax_date > recvdate or onset_date > recvdate as order",
        "numdays <> datediff(onset_date, vax_date) as interval",
        "abs(age_yrs - cage_yr) >= 1 as age",
        f"year(vax_date) < {FIRST_COVID_VACCINE_YEAR} as before")
    others = (vaccines.selectExpr("vaers_id", "vax_type = 'COVID19' as covid")
              .unionByName(symptoms.selectExpr("vaers_id", "false as covid")))
    flags = ("reported", "covid", "order", "interval", "age", "before")
    known = told.unionByName(others, allowMissingColumns=True).groupBy("vaers_id").agg(
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags])
    problems = {"order": F.col("order"), "interval": F.col("interval"), "age": F.col("age"),
                "early": F.col("before") & F.col("covid"), "no_report": ~F.col("reported")}
    return known.select("vaers_id", F.explode(F.array_compact(F.array(
        *[F.when(shown, F.lit(name)) for name, shown in problems.items()]))).alias("problem"))


def duplicate_reports(reports: DataFrame, symptoms: DataFrame) -> DataFrame:
    """(vaers_id, case_id, reports) for each report that tells of the same case as another.

    Two reports match if they agree in sex, age, dates and state, an unknown
    state agreeing with any, and at least half of the terms of the one with
    fewer terms are terms of the other.  Matches chain into cases.

    Reports alike in all of that are compared as one.  A set of m terms that
    shares half of them with another shares one of its m // 2 + 1 rarest, so
    only sets that meet in such a term are compared.  The work grows with the
    square of the different term sets told with one such term, sex, age and dates.
    """
    terms = report_terms(symptoms)
    common = terms.groupBy("cleaned_symptoms").agg(F.count("*").alias("n"))
    term_sets = terms.join(common, "cleaned_symptoms").groupBy("vaers_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "cleaned_symptoms")))["cleaned_symptoms"].alias("terms"))
    state = F.coalesce(F.concat(F.lit("="), F.upper("state")), F.lit(""))
    told = (reports.dropna(subset=list(CASE_FIELDS))
            .select("vaers_id", *CASE_FIELDS, state.alias("state")).distinct().join(term_sets, "vaers_id"))
    alike = [*CASE_FIELDS, "state", "terms"]
    firsts = told.groupBy(*alike).agg(F.min("vaers_id").alias("first"))
    copies = told.join(firsts, alike).select(F.col("vaers_id").alias("a"), F.col("first").alias("b"))

    size = F.size("terms")
    fewer = firsts.withColumn("term", F.explode(F.slice("terms", F.lit(1), F.floor(size / 2).cast("int") + 1)))
    more = firsts.select(*CASE_FIELDS, F.explode("terms").alias("term"), F.col("state").alias("other_state"),
                         F.col("terms").alias("other_terms"), F.col("first").alias("other"))
    similar = (fewer.join(more, [*CASE_FIELDS, "term"])
               .where((F.col("first") != F.col("other")) & (size <= F.size("other_terms")))
               .where("state = other_state or state = '' or other_state = ''")
               .where(F.size(F.array_intersect("terms", "other_terms")) * 2 >= size)
               .select(F.col("first").alias("a"), F.col("other").alias("b")))
    cases = connected_components(copies.unionByName(similar)).select(
        F.col("node").alias("vaers_id"), F.col("component_id").alias("case_id"))
    return cases.join(cases.groupBy("case_id").agg(F.count("*").alias("reports")), "case_id").select(
        "vaers_id", "case_id", "reports")
