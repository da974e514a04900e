"""Writing results: stored tables, CSV exports and typed snapshots.

Every writer returns the data read back from where it was written, so the
caller continues from the written copy rather than recomputing the plan,
and a lost executor afterwards cannot force the work to be redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV dialect of exports: a header, quotes doubled inside quoted fields
# (so a backslash is an ordinary character), surrounding spaces kept, null
# as an empty field and the empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
# Reading the same dialect back: an empty unquoted field is null and ""
# is the empty string.  Spark nulls any field equal to ``nullValue``, the
# quoted empty one included, so it is set to a NUL character that text
# fields never hold.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def save_table(df: DataFrame, name: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` as the Parquet table ``name`` stored at ``path``, replacing it.

    The new files are written to the table's location and registered in the
    catalog; the returned DataFrame reads the stored table.
    """
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark = df.sparkSession
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save a cleaned result over the stored table of the same name.

    The result is first written to a sibling folder and read from there, so
    a result computed from the table it replaces never reads files that the
    overwrite is deleting.
    """
    staged = df.sparkSession.read.parquet(_write_parquet(df, path.rstrip("/") + "-staged"))
    return save_table(staged, name, path)


def _write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def export_csv(df: DataFrame, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Write ``df`` as CSV with a header and no index column; return it read back.

    Read back with the DataFrame's own schema, values survive exactly:
    backslashes, commas, quotes and surrounding spaces stay, and null stays
    distinct from the empty string.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, schema or df.schema)


def read_csv(spark, path: str, schema: StructType | str) -> DataFrame:
    """Read an exported CSV folder with a known schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def read_csv_inferred(spark, path: str) -> DataFrame:
    """Read an intermediate or result CSV with a header, inferring column types.

    Inference costs an extra pass over the files; use ``read_csv`` with a
    schema wherever the schema is known.  Whole numbers are always bigint, so
    the type does not depend on how large the ids happen to be.
    """
    found = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)
    return found.select(*(F.col(f"`{name}`").cast("bigint").alias(name) if kind == "int" else F.col(f"`{name}`")
                          for name, kind in found.dtypes))


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Save a result with its types as Parquet at ``path`` (replacing it); read it back."""
    return df.sparkSession.read.parquet(_write_parquet(df, path))
