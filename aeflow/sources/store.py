"""The stored tables: Parquet below one root folder, one folder per load and file year.

A year is the unit of replacement: a release of a year replaces that year and
leaves every other year's files untouched.

Nothing is changed in place.  A load writes its rows to a folder of its own, and a
small file in ``versions`` then says which folder holds which year of which table.
Readers go by the newest such file, so a load that stops part way changes nothing
for them, and running it again gives the same tables.  Changes made within
``one_version`` appear together: a reader sees all tables of the old release or all
of the new one.  One writer works on a store at a time.  Replaced folders stay, as
readers may still use them; ``unused_folders`` lists them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aeflow import schemas

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def known_type(column: str) -> str | None:
    """The pinned type of a known column; None for others."""
    kinds = {"bigint": schemas.BIGINT_COLUMNS, "int": schemas.INT_COLUMNS, "double": schemas.DOUBLE_COLUMNS,
             "string": schemas.TEXT_COLUMNS}
    return next((kind for kind, names in kinds.items() if column in names), None)


def inferred_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """The type that the texts of each column show, from one pass over ``df``.

    bigint if every row has a whole number, double if all filled rows have numbers,
    else string, also where no row is filled.  The pass only counts, so partial
    counts of any part of the rows can be added up.
    """
    def count(column: str, *conditions: Column) -> Column:
        filled = F.col(f"`{column}`").isNotNull()
        for condition in conditions:
            filled &= condition
        return F.count_if(filled)

    def counts(c: str) -> list[Column]:
        text = F.col(f"`{c}`")
        return [count(c), count(c, text.rlike(NUMBER)), count(c, text.rlike(WHOLE_NUMBER), text.try_cast("bigint").isNotNull())]

    if not columns:
        return {}
    rows, *found = df.agg(F.count(F.lit(1)), *[n for c in columns for n in counts(c)]).first()
    kinds = {}
    for i, column in enumerate(columns):
        filled, numbers, whole = found[3 * i:3 * i + 3]
        kinds[column] = "string" if not filled or numbers < filled else "bigint" if whole == rows else "double"
    return kinds


def first_schema(df: DataFrame) -> StructType:
    """The schema of a table created from ``df``, its first file.

    Known columns have their pinned types, and text in other columns shows its type
    (see ``inferred_types``).
    """
    unknown = [f.name for f in df.schema.fields if known_type(f.name) is None and isinstance(f.dataType, StringType)]
    kinds = inferred_types(df, unknown)
    return StructType([StructField(f.name, StructType.fromDDL(f"x {kind}")["x"].dataType if kind else f.dataType)
                       for f in df.schema.fields for kind in [known_type(f.name) or kinds.get(f.name)]])


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Match ``df`` to a stored schema by column name.

    Columns are cast to the stored types, and what does not parse becomes null; a
    stored column missing from ``df`` is null-filled; a column the table does not
    have is rejected, and nothing is written.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the stored table: {', '.join(extra)}")
    return df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


class Store:
    """Tables of release rows below one root folder, also registered as ``<database>.<name>``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "aeflow_store"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._draft: dict | None = None
        # Qualified names keep the tables apart from temporary views of the same name.
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_db'")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _versions(self) -> DataFrame:
        return self.spark.read.schema("version long, tables string").json(self.path("versions"))

    def _current(self) -> dict:
        """The newest version: its number, and each table's schema and folder per year."""
        if self._draft is not None:
            return self._draft
        try:
            newest = self._versions().orderBy(F.desc("version")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            newest = None
        return {"version": newest.version, "tables": json.loads(newest.tables)} if newest else {"version": 0, "tables": {}}

    @contextmanager
    def one_version(self) -> Iterator[None]:
        """Publish all changes made inside together at the end, or none of them if it fails."""
        if self._draft is not None:  # part of a larger change
            yield
            return
        self._draft = self._current()
        before = json.dumps(self._draft["tables"])
        try:
            yield
            draft = self._draft
        finally:
            self._draft = None
        tables = json.dumps(draft["tables"])
        if tables == before:
            return
        # Spark moves the finished file into place, so readers find it whole or not at all.
        (self.spark.createDataFrame([(draft["version"] + 1, tables)], "version long, tables string")
         .coalesce(1).write.mode("append").json(self.path("versions")))
        for name, table in draft["tables"].items():
            if json.loads(before).get(name) != table:
                self._refresh(name)

    def exists(self, name: str) -> bool:
        """Whether the store holds the table, from this session or an earlier one."""
        return name in self._current()["tables"]

    def table(self, name: str) -> DataFrame:
        """The table as of now: later loads do not change what this DataFrame reads."""
        self.require([name])
        table = self._current()["tables"][name]
        schema = StructType.fromJson(table["schema"])
        if not table["years"]:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*table["years"].values())
                .select(*schema.fieldNames()))

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._current()["tables"][name]["schema"])

    def years(self, name: str) -> set[int]:
        """File years that the table holds."""
        return {int(year) for year in self._current()["tables"].get(name, {"years": {}})["years"]}

    def create_table(self, name: str, first: DataFrame, schema: StructType | None = None) -> bool:
        """Create the table with the types of its first file (or ``schema``), if absent.

        Returns True if created.  An existing table is never changed.
        """
        if self.exists(name):
            return False
        fields = sorted((schema or first_schema(first)).fields, key=lambda f: f.name == "year")
        with self.one_version():
            self._draft["tables"][name] = {"schema": StructType(fields).jsonValue(), "years": {}}
        return True

    def _write(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new folder of the table; return the folder of each year."""
        folder = f"{self.path(name)}/load={uuid4().hex}"
        rows.write.partitionBy("year").parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).inputFiles()
        return {year: f"{folder}/year={year}" for year in {re.search(r"/year=(-?\d+)/", f)[1] for f in written}}

    def append_year(self, name: str, rows: DataFrame) -> None:
        """Append rows to the table by column name (see ``conform_to``).

        The years that ``rows`` holds are written anew with their old rows.
        """
        aligned = conform_to(rows, self.schema(name))
        years = [r.year for r in aligned.select("year").distinct().collect()]
        held = self.table(name).where(F.col("year").isin(years))
        with self.one_version():
            self._draft["tables"][name]["years"] |= self._write(name, held.unionByName(aligned))

    def replace_year(self, name: str, year: int, rows: DataFrame) -> None:
        """Make ``year`` hold exactly ``rows``; other years stay as they are.

        Rows of other years in ``rows`` are ignored.  With no rows, the year is emptied.
        """
        aligned = conform_to(rows, self.schema(name)).where(F.col("year") == year)
        with self.one_version():
            years = self._draft["tables"][name]["years"]
            years.pop(str(year), None)
            years |= self._write(name, aligned)

    def _refresh(self, name: str) -> None:
        """Declare the table in the session catalog and point its partitions at the current folders."""
        table, full = self._current()["tables"][name], self.qualified(name)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in StructType.fromJson(table["schema"]).fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({ddl}) USING parquet "
                       f"PARTITIONED BY (year) LOCATION '{self.path(name)}'")
        known = {r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {full}").collect()}
        for year in known - table["years"].keys():
            self.spark.sql(f"ALTER TABLE {full} DROP PARTITION (year = {year})")
        for year, folder in table["years"].items():
            change = "PARTITION (year = {0}) SET LOCATION" if year in known else "ADD PARTITION (year = {0}) LOCATION"
            self.spark.sql(f"ALTER TABLE {full} {change.format(year)} '{folder}'")
        self.spark.catalog.refreshTable(full)

    def unused_folders(self) -> list[str]:
        """Folders that earlier versions used and the newest does not, free to remove once no reader needs them."""
        def folders(tables: dict) -> set[str]:
            return {folder for table in tables.values() for folder in table["years"].values()}

        earlier = set().union(*(folders(json.loads(r.tables)) for r in self._versions().collect()))
        return sorted(earlier - folders(self._current()["tables"]))

    def require(self, names) -> None:
        """Fail naming every required table that is missing."""
        held = self._current()["tables"]
        missing = [n for n in names if n not in held]
        if missing:
            raise LookupError(f"missing stored tables: {', '.join(missing)}")
