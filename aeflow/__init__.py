"""Adverse-event report analytics on Spark.

The package turns yearly releases of vaccine adverse-event files (reports,
vaccine lines and coded symptom lines) into stored, year-partitioned tables
and answers two questions over them as lazy DataFrame plans:

* per manufacturer, dose and administration site: how many cases, at what
  age and after how many days until onset (``plans.summary``);
* per manufacturer and dose: which symptoms are reported most
  (``plans.symptom_ranking`` and ``plans.symptom_text``).

Sub-packages:

``sources``    reading the stored tables and release CSV files, and writing
               the year-partitioned store and result exports.
``functions``  column expressions (dose buckets, site names, text cleaning,
               display rounding and formatting).
``operators``  DataFrame -> DataFrame building blocks (release merging, joins,
               aggregates, rankings, orderings, profiles).
``plans``      the composed analyses and the ingestion and refresh jobs.
``streaming``  Structured Streaming variants of ingestion and case counting.
``jobs``       one function per analysis taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
