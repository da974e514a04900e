"""Finding and scanning the yearly release CSV files.

A release of file year Y is a folder ``<Y>VAERSData`` (any letter case)
holding ``<Y>VAERSDATA.csv``, ``<Y>VAERSVAX.csv`` and
``<Y>VAERSSYMPTOMS.csv``.  Each file is scanned on its own, because one scan
over files with different headers would merge their columns by position.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.sources.csv_records import csv_records

# Field texts read as missing, as the common CSV readers of the data
# science stack treat them by default.
NA_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Spark decodes each invalid UTF-8 byte as this replacement character.
REPLACEMENT_CHAR = "\ufffd"

RELEASE_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The same dialect for a record on its own.
RECORD_OPTIONS = {k: v for k, v in RELEASE_CSV_OPTIONS.items() if k not in ("header", "encoding")}


@dataclass(frozen=True)
class ReleaseFile:
    """One release CSV: its path, name, file year and table name."""

    path: str
    file_name: str
    year: int
    table: str


def tag_file_name(file_name: str) -> tuple[int, str]:
    """``(year, table)`` of a release file name.

    The stem before the first '.' gives the year (first four characters) and
    the table (characters after the ninth, lower-cased):
    '2021VAERSVAX.csv' -> (2021, 'vax').
    """
    stem = file_name.split(".", 1)[0]
    return int(stem[:4]), stem[9:].lower()


def tag_from_filename(file_names: DataFrame, column: str = "file_name") -> DataFrame:
    """Year and table name derived from a column of release file names."""
    stem = F.substring_index(F.col(column), ".", 1)
    return file_names.select(
        F.col(column).alias("file_name"),
        F.substring(stem, 1, 4).cast("int").alias("year"),
        F.lower(F.expr("substring(substring_index(file_name, '.', 1), 10)")).alias("table_name"),
    )


def _any_case(text: str) -> str:
    """A glob matching ``text`` in any letter case."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in text)


def year_folder_glob(root: str, year: int) -> str:
    return f"{root.rstrip('/')}/{year}{_any_case('VAERSData')}"


def find_year_files(spark: SparkSession, root: str, year: int) -> list[ReleaseFile]:
    """The release CSVs of one year under ``root``.

    The folder name matches in any case; a file counts only if its name ends
    in '.csv' exactly, so 'notes.txt' or '2021VAERSVAX.csv.bak' are ignored.
    Only file paths are listed (a handful per year); no data is read.
    """
    listing = (spark.read.format("binaryFile")
               .option("pathGlobFilter", "*.csv")
               .load(year_folder_glob(root, year))
               .select("path"))
    try:
        paths = [r.path for r in listing.collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    found = []
    for path in sorted(paths):
        name = path.rsplit("/", 1)[-1]
        if not name.endswith(".csv"):
            continue
        file_year, table = tag_file_name(name)
        found.append(ReleaseFile(path=path, file_name=name, year=file_year, table=table))
    return found


def normalise_name(name: str) -> str:
    return name.strip().lower()


def null_markers(c: Column, markers=NA_MARKERS) -> Column:
    """Null for a field equal to one of the missing-value markers."""
    return F.when(~c.isin(*markers), c)


def drop_invalid_bytes(c: Column) -> Column:
    """Remove the characters that invalid bytes were decoded to."""
    return F.replace(c, F.lit(REPLACEMENT_CHAR), F.lit(""))


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one release CSV leniently, every column as text.

    Header names are trimmed and lower-cased.  Quoted fields keep commas, doubled
    quotes, line breaks and backslashes.  Invalid UTF-8 bytes are dropped and
    missing-value markers become null; other values keep their spaces.  A record
    with fewer fields than the header is filled with nulls, and surplus fields are cut.

    Three more columns tell of the record: ``_line``, its 1-based position in the
    file, ``_record``, its text, and ``_surplus``, the number of fields that it has
    more than the header, negative where some are missing.
    """
    header = [normalise_name(c) for c in spark.read.options(**RELEASE_CSV_OPTIONS).csv(path).columns]
    if not header:
        return spark.createDataFrame([], "vaers_id string, _line long, _record string, _surplus int")
    places = [f"_{i}" for i in range(len(header))]
    record = F.regexp_replace("record", r"\r\z", "")
    fields = F.from_csv(record, ", ".join(f"{place} string" for place in places), RECORD_OPTIONS)
    rows = csv_records(spark, path).where("number > 0").withColumn("fields", fields)
    # Commas outside quotes separate fields.
    bare = F.regexp_replace(record, r'"[^"]*+"', "")
    n_fields = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1
    return rows.select(*[null_markers(drop_invalid_bytes(F.col(f"fields.{place}"))).alias(name)
                         for place, name in zip(places, header)],
                       F.col("number").alias("_line"), record.alias("_record"),
                       (n_fields - len(header)).alias("_surplus"))


def line_problem(types: dict[str, str]) -> Column:
    """What is wrong with a record that ``scan_records`` read, or null.

    ``types`` names the type that each column is to have.  ``id`` and ``measure``: a
    text stands where the report id or another number belongs; ``surplus`` and
    ``missing``: the record has more or fewer fields than the header.  Of several
    problems, one that keeps the record from being stored is named first.
    """
    unreadable = [F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(kind).isNull()
                  for c, kind in types.items() if kind != "string" and c != "vaers_id"]
    wrong_id = F.col("vaers_id").isNotNull() & F.col("vaers_id").try_cast("bigint").isNull()
    return (F.when(wrong_id, "id").when(F.col("_surplus") > 0, "surplus")
            .when(reduce(Column.__or__, unreadable, F.lit(False)), "measure").when(F.col("_surplus") < 0, "missing"))


def scan_csv_lenient(spark: SparkSession, path: str) -> DataFrame:
    """The records of one release CSV, every column as text, with ``_line`` (see ``scan_records``)."""
    return scan_records(spark, path).drop("_record", "_surplus")


def scan_year(spark: SparkSession, root: str, year: int) -> dict[str, DataFrame]:
    """Each of the year's release files scanned into a table of its records.

    Returns ``{file_name: DataFrame}``; each DataFrame has the file's
    columns as text plus ``_line``.
    """
    return {f.file_name: scan_csv_lenient(spark, f.path) for f in find_year_files(spark, root, year)}


def scan_year_lines(spark: SparkSession, root: str, year: int) -> DataFrame:
    """One row per record of each of the year's files: ``file_name, vaers_id, line_no``."""
    parts = [df.select(F.lit(name).alias("file_name"),
                       F.col("vaers_id").cast("bigint").alias("vaers_id"),
                       F.col("_line").alias("line_no"))
             for name, df in scan_year(spark, root, year).items()]
    if not parts:
        return spark.createDataFrame([], "file_name string, vaers_id bigint, line_no bigint")
    return reduce(DataFrame.unionByName, parts)
