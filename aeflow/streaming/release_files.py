"""Ingest release files as they land in a watched folder.

The stream carries file paths only (never file contents); each micro-batch
applies its new files in arrival order exactly as a batch load of that file
would.  The checkpoint records which files were handed out, so a restarted
query continues with the files it has not seen.  A batch that fails part way
is run again after a restart; that is harmless because applying a file is
idempotent: a current year is replaced whole and a past year already held
is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeflow.plans.ingest import ingest_file
from aeflow.sources.release_files import ReleaseFile, tag_file_name
from aeflow.sources.store import Store

# The fixed schema of Spark's binary file source; only path and time are read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Spark skips files much older than the newest one unless told otherwise; a copy
# that keeps its old time is still a new arrival.
ANY_AGE = "36500d"


def release_file_paths(spark: SparkSession, watch_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of newly arrived '.csv' files below ``watch_dir``: path and time."""
    reader = (spark.readStream.format("binaryFile")
              .schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.csv")
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(watch_dir).select("path", "modificationTime")


def apply_files(batch: DataFrame, store: Store, current_year: int) -> list[str]:
    """Apply a micro-batch's files in arrival order; return their names.

    A batch lists a bounded number of file paths, so they are read to the
    driver to schedule one load per file.  The store shows all of them at once.
    """
    spark = batch.sparkSession
    files = sorted(batch.collect(), key=lambda r: (r.modificationTime, r.path))
    applied = []
    with store.one_version():
        for r in files:
            name = r.path.rsplit("/", 1)[-1]
            if not name.endswith(".csv"):
                continue
            year, table = tag_file_name(name)
            ingest_file(spark, ReleaseFile(r.path, name, year, table), current_year, store)
            applied.append(name)
    return applied


def start_release_ingest(spark: SparkSession, watch_dir: str, store: Store, current_year: int,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the watched-folder ingestion.

    With ``available_now`` the query processes every file present and
    stops; otherwise it keeps polling.
    """
    stream = release_file_paths(spark, watch_dir, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _batch_id: apply_files(df, store, current_year))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
