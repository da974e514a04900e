"""Case, age and onset summary per manufacturer, dose bucket and site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.functions.codes import decode_site, dose_bucket
from aeflow.functions.dates import calendar_day
from aeflow.operators.aggregates import cohort_stats
from aeflow.operators.cleaning import drop_incomplete, filter_vaccine_type

REQUIRED_SUMMARY_FIELDS = ("vax_dose_series", "v_adminby", "numdays", "age_yrs", "vax_date")


def summary_extract(vaccines: DataFrame, reports: DataFrame, dose_rule: str = "default",
                    vaccine_type: str = "COVID19", with_years: bool = False) -> DataFrame:
    """Vaccine lines of one type joined to their report, cleaned: the stats table.

    ``vaccines`` and ``reports`` are current rows.  Pairs are formed on the
    report id alone; a pair missing dose, site, onset, age or vaccination
    date is dropped (those null filters are pushed below the join into each
    side's scan), the site code is decoded and the dose bucketed.
    Output: ``vax_manu, vax_dose_series, v_adminby, vax_date, numdays,
    age_yrs, vaers_id``; ``with_years`` adds the file years of both lines as
    ``vaccine_year`` and ``report_year``.
    """
    years = [[F.col("year").alias(name)] if with_years else [] for name in ("vaccine_year", "report_year")]
    covid = filter_vaccine_type(vaccines, vaccine_type).select(
        "vaers_id", "vax_manu", "vax_dose_series", *years[0])
    rep = reports.select("vaers_id", "v_adminby", "vax_date", "numdays", "age_yrs", *years[1])
    pairs = drop_incomplete(covid.join(rep, "vaers_id", "inner"), REQUIRED_SUMMARY_FIELDS)
    return pairs.select(
        "vax_manu",
        dose_bucket(dose_rule).alias("vax_dose_series"),
        decode_site("v_adminby").alias("v_adminby"),
        "vax_date", "numdays", "age_yrs", "vaers_id", *(["vaccine_year", "report_year"] if with_years else []),
    )


def summary_report(vaccines: DataFrame, reports: DataFrame, dose_rule: str = "default",
                   vaccine_type: str = "COVID19") -> DataFrame:
    """Cases, mean and sample deviation of onset and age per manufacturer, dose and site.

    A null manufacturer is a group of its own; ``cases`` counts vaccine
    lines, so a report with two lines counts twice.
    """
    return cohort_stats(summary_extract(vaccines, reports, dose_rule, vaccine_type))


def summary_notebook_twin(vaccines: DataFrame, reports: DataFrame) -> DataFrame:
    """The summary without null-manufacturer groups, onset columns named ``*_days``."""
    extract = summary_extract(vaccines, reports).filter(F.col("vax_manu").isNotNull())
    return cohort_stats(extract, onset_names=("avg_onset_days", "std_onset_days"))


def cohort_trend(extract: DataFrame) -> DataFrame:
    """Cases per cohort and month of vaccination, from the rows of the summary extract.

    ``month`` is the first day of the month of ``vax_date`` (``MM/DD/YYYY``).
    Text of another form or without a real calendar day counts under a null month.
    """
    month = F.trunc(calendar_day("vax_date"), "month")
    return (extract.groupBy("vax_manu", "vax_dose_series", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("cases")))
