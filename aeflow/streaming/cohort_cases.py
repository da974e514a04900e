"""Running case counts per manufacturer, dose bucket and site from streamed lines.

Two checkpointed streaming queries, because Spark does not aggregate the
output of a stream-stream join within one query:

1. ``pairs``: vaccine lines (COVID-19, with a dose) and report lines (with
   site, onset, age and vaccination date) stream in and are inner-joined on
   the report id.  The join keeps both sides' narrow projections in its
   state store, so a vaccine line whose report arrives later still pairs.
   Matched pairs are appended to a Parquet sink (exactly once).
2. ``counts``: the pair files are read as a stream and counted per group
   (a small state: one row per group); after each micro-batch the complete
   counts replace the output table.

The final counts do not depend on arrival order or batch sizes.  Without an
event-time watermark the join state holds every line seen; the settings of
``aeflow.session`` keep it on disk, in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.functions.codes import bucket_dose, decode_site
from aeflow.streaming.release_files import ANY_AGE

VACCINE_STREAM_SCHEMA = (
    "vaers_id bigint, year int, line_no bigint, vax_type string, vax_manu string, "
    "vax_dose_series string"
)
REPORT_STREAM_SCHEMA = (
    "vaers_id bigint, v_adminby string, vax_date string, numdays double, age_yrs double"
)
PAIR_SCHEMA = "vax_manu string, vax_dose_series string, v_adminby string"


def _stream(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def case_pairs(vaccines: DataFrame, reports: DataFrame, vaccine_type: str = "COVID19") -> DataFrame:
    """Cleaned (manufacturer, dose bucket, site) pairs of vaccine and report lines."""
    v = (vaccines.filter((F.col("vax_type") == F.lit(vaccine_type)) & F.col("vax_dose_series").isNotNull())
         .select("vaers_id", "vax_manu", bucket_dose("vax_dose_series").alias("vax_dose_series")))
    r = (reports.dropna(subset=["v_adminby", "vax_date", "numdays", "age_yrs"])
         .select("vaers_id", decode_site("v_adminby").alias("v_adminby")))
    return v.join(r, "vaers_id", "inner").select("vax_manu", "vax_dose_series", "v_adminby")


def start_pairs(spark: SparkSession, vaccines_dir: str, reports_dir: str, pairs_dir: str,
                checkpoint_dir: str, max_files: int | None = None, available_now: bool = True):
    """Start query 1: the stream-stream join appending pairs to ``pairs_dir``."""
    pairs = case_pairs(_stream(spark, vaccines_dir, VACCINE_STREAM_SCHEMA, max_files),
                       _stream(spark, reports_dir, REPORT_STREAM_SCHEMA, max_files))
    w = (pairs.writeStream.outputMode("append").format("parquet")
         .option("path", pairs_dir).option("checkpointLocation", checkpoint_dir))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")).start()


def start_counts(spark: SparkSession, pairs_dir: str, out_dir: str, checkpoint_dir: str,
                 available_now: bool = True):
    """Start query 2: complete counts per group, replacing ``out_dir`` each batch."""
    counts = (_stream(spark, pairs_dir, PAIR_SCHEMA, None)
              .groupBy("vax_manu", "vax_dose_series", "v_adminby")
              .agg(F.count(F.lit(1)).alias("cases")))

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    w = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint_dir))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")).start()


def run_cohort_cases(spark: SparkSession, vaccines_dir: str, reports_dir: str, work_dir: str,
                     max_files: int | None = None) -> DataFrame:
    """Process everything available through both queries; return the counts.

    Calling it again with the same ``work_dir`` resumes from the checkpoints
    and folds in only newly arrived files.
    """
    q1 = start_pairs(spark, vaccines_dir, reports_dir, f"{work_dir}/pairs",
                     f"{work_dir}/checkpoints/pairs", max_files)
    q1.awaitTermination()
    q2 = start_counts(spark, f"{work_dir}/pairs", f"{work_dir}/counts", f"{work_dir}/checkpoints/counts")
    q2.awaitTermination()
    return spark.read.schema(PAIR_SCHEMA + ", cases bigint").parquet(f"{work_dir}/counts")
