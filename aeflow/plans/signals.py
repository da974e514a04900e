"""Which symptoms stand out: by vaccine type, and in narratives against coded lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.functions.dates import calendar_day
from aeflow.functions.text import normalise_term
from aeflow.schemas import SYMPTOM_SLOTS
from aeflow.session import new_work_dir
from aeflow.sources.results import snapshot

SIGNAL_REPORTS = 3
"""Fewer reports of a term never stand out."""
SIGNAL_RATIO = 2
LINES_PER_TASK = 100_000
_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _slots(symptoms: DataFrame) -> DataFrame:
    """(vaers_id, slot) for each filled symptom slot."""
    return symptoms.select("vaers_id", F.explode(F.array(*SYMPTOM_SLOTS)).alias("slot")).where("slot is not null")


def report_terms(symptoms: DataFrame) -> DataFrame:
    """(vaers_id, cleaned_symptoms): each term that a report names, once.

    The lines of a report are brought together first, in partitions of a certain
    number of lines: packed lines are so small that partitions of a certain size would
    hold too many terms for a task's memory.
    """
    together = symptoms.select("vaers_id", *SYMPTOM_SLOTS).repartition(symptoms.count() // LINES_PER_TASK + 1, "vaers_id")
    return (_slots(together)
            .select("vaers_id", normalise_term("slot").alias("cleaned_symptoms"))
            .where("cleaned_symptoms <> ''").distinct())


def symptom_signals(vaccines: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Proportional reporting ratio of each vaccine type and symptom term.

    ``prr`` divides the share of the type's reports that name the term by the
    share among all other reports; it is null if no other report names it.
    Only reports with both a vaccine line and a term count, each once.
    """
    terms = report_terms(symptoms)
    types = vaccines.select("vaers_id", "vax_type").distinct()
    typed = types.join(terms, "vaers_id", "left_semi")
    per_type = typed.groupBy("vax_type").agg(F.count("*").alias("type_reports"))
    per_term = (terms.join(types, "vaers_id", "left_semi")
                .groupBy("cleaned_symptoms").agg(F.count("*").alias("term_reports")))
    everyone = typed.agg(F.count_distinct("vaers_id")).scalar()
    both = terms.join(types, "vaers_id").groupBy("vax_type", "cleaned_symptoms").agg(F.count("*").alias("reports"))
    elsewhere = F.col("term_reports") - F.col("reports")
    others = everyone - F.col("type_reports")
    share = F.col("reports") / F.col("type_reports")
    return both.join(per_type, "vax_type").join(per_term, "cleaned_symptoms").select(
        "vax_type", "cleaned_symptoms", "reports", "type_reports", "term_reports",
        F.when(elsewhere > 0, share / (elsewhere / others)).alias("prr"))


def emerging_signals(reports: DataFrame, vaccines: DataFrame, symptoms: DataFrame) -> DataFrame:
    """The week in which each symptom first stood out among a vaccine type's reports.

    Reports count from the week they were first received in.  After each week, a
    term stands out for a type if at least ``SIGNAL_REPORTS`` of the type's
    reports name it and its share among them is at least ``SIGNAL_RATIO`` times
    its share among all other reports.  ``reports`` and ``prr`` are those of the
    first such week; ``lasting`` tells whether the term still stands out at the end.

    A pair's own counts change only in weeks that bring reports with the term.
    One row per such week is shuffled; the weeks up to the next are filled in
    from the weekly totals of the types, whose number does not grow with the reports.
    """
    received = (reports.groupBy("vaers_id").agg(F.min(calendar_day("recvdate")).alias("day")).where("day is not null")
                .select("vaers_id", F.trunc("day", "week").alias("week")))
    terms = report_terms(symptoms)
    types = vaccines.select("vaers_id", "vax_type").distinct()
    typed = types.join(terms, "vaers_id", "left_semi").join(received, "vaers_id")
    termed = terms.join(types, "vaers_id", "left_semi").join(received, "vaers_id")

    def so_far(n: str, *keys: str) -> Column:
        return F.sum(n).over(Window.partitionBy(*keys).orderBy("week"))

    # One row per week in which reports came in.
    weeks = (typed.select("vaers_id", "week").distinct().groupBy("week").agg(F.count("*").alias("n"))
             .select("week", F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("week")).alias("everyone")))
    by_type = typed.groupBy("vax_type", "week").agg(F.count("*").alias("n"))
    totals = (by_type.select("vax_type").distinct()
              .withColumn("weeks", weeks.agg(F.collect_list(F.struct("week", "everyone"))).scalar())
              .select("vax_type", F.inline("weeks")).join(by_type, ["vax_type", "week"], "left")
              .select("vax_type", F.col("week").alias("at"), "everyone",
                      F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("vax_type").orderBy("week")).alias("of_type")))

    both = (termed.join(types, "vaers_id").groupBy("vax_type", "cleaned_symptoms", "week")
            .agg(F.count("*").alias("n")))
    pairs = both.groupBy("vax_type", "cleaned_symptoms").agg(F.sum("n").alias("n")).where(F.col("n") >= SIGNAL_REPORTS)
    by_term = termed.groupBy("cleaned_symptoms", "week").agg(F.count("*").alias("n")).select(
        "cleaned_symptoms", "week", so_far("n", "cleaned_symptoms").alias("with_term"))
    pair = ["vax_type", "cleaned_symptoms"]
    spans = (pairs.drop("n").join(by_term, "cleaned_symptoms").join(both, [*pair, "week"], "left")
             .withColumn("reports", so_far("n", *pair))
             .withColumn("until", F.lead("week").over(Window.partitionBy(*pair).orderBy("week")))
             .where(F.col("reports") >= SIGNAL_REPORTS))

    # Products of counts are compared exactly, so that a share of just twice the other counts.
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("reports", "with_term", "everyone", "of_type")}
    others = F.col("everyone") - F.col("of_type")
    stands_out = (others > 0) & (exact["reports"] * (exact["everyone"] - exact["of_type"])
                                 >= SIGNAL_RATIO * (exact["with_term"] - exact["reports"]) * exact["of_type"])
    elsewhere = F.col("with_term") - F.col("reports")
    prr = F.when(elsewhere > 0, (F.col("reports") / F.col("of_type")) / (elsewhere / others))
    weekly = (spans.join(totals, "vax_type").where("at >= week and (until is null or at < until)")
              .withColumn("stands_out", stands_out).withColumn("prr", F.when(F.col("stands_out"), prr)))
    return (weekly.groupBy(*pair)
            .agg(F.min(F.when(F.col("stands_out"), F.struct("at", "reports", "prr"))).alias("first"),
                 F.max(F.struct("at", "stands_out"))["stands_out"].alias("lasting"))
            .where("first is not null")
            .select(*pair, F.col("first.at").alias("first_week"), "first.reports", "first.prr", "lasting"))


def _words(text: str) -> Column:
    return F.transform(F.regexp_extract_all(F.col(text), F.lit(_WORD), F.lit(0)), F.lower)


def uncoded_symptoms(reports: DataFrame, symptoms: DataFrame) -> DataFrame:
    """Per symptom term, the reports whose narrative names it and those that do not code it.

    A narrative names a term if the term's words follow each other in it, in
    any case and with any punctuation between.  The distinct slot texts are stored
    first with their terms: being few, they are sent to the narratives, which are
    never shuffled.  Only a word that begins a term starts runs of words, as long as
    the terms that it begins.  Terms that no narrative names have no row.
    """
    spark, slots = symptoms.sparkSession, _slots(symptoms)
    texts = snapshot(slots.select("slot").distinct().select("slot", _words("slot").alias("words"))
                     .where(F.size("words") > 0).withColumn("term", F.array_join("words", " ")).coalesce(1),
                     new_work_dir(spark, "slot-texts"))
    terms = snapshot(texts.select("term").distinct().coalesce(1), new_work_dir(spark, "terms"))
    begins = snapshot(texts.select(F.col("words")[0].alias("word"), F.size("words").alias("n")).distinct().coalesce(1),
                      new_work_dir(spark, "term-starts"))
    coded = slots.join(texts, "slot").select("vaers_id", "term").distinct()
    told = (reports.select("vaers_id", _words("symptom_text").alias("words"))
            .select("vaers_id", "words", F.posexplode("words").alias("at", "word")))
    named = (told.join(begins, "word")
             .select("vaers_id", F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("term"))
             .join(terms, "term").distinct())
    return (named.join(coded.withColumn("coded", F.lit(True)), ["vaers_id", "term"], "left")
            .groupBy("term").agg(F.count("*").alias("named"), F.count_if(F.col("coded").isNull()).alias("uncoded")))
