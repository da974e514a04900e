"""Release CSV scanning and the year-partitioned store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aeflow.plans.ingest import ingest_year, stored_rows
from aeflow.sources import release_files
from aeflow.sources.store import Store

HEADER = "VAERS_ID,LINE_NO,VAX_TYPE,VAX_MANU,VAX_DOSE_SERIES\n"


def write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def release(work_dir):
    """A 2021 release folder (lower-case name) with odd files and values."""
    folder = f"{work_dir}/rel/2021vaersdata"
    write(f"{folder}/2021VAERSVAX.csv", (
        '" VAERS_ID ",LINE_NO,VAX_TYPE,VAX_MANU,VAX_DOSE_SERIES,NOTE\n'
        '1,1,COVID19,PFIZER\\BIONTECH,N/A,"caf\xe9 x"\n'
        '2,2,COVID19,"MODERNA\\",2,"a ""quoted"", line\nbreak"\n'
        '3,3,COVID19 ,MODERNA,UNK,  spaced  \n'
        '4,4,COVID19,JANSSEN,,NA\n').encode("latin-1"))
    write(f"{folder}/notes.txt", b"not data\n")
    write(f"{folder}/2021VAERSVAX.csv.bak", b"VAERS_ID\n9\n")
    return f"{work_dir}/rel"


def test_find_year_files_by_suffix_and_any_folder_case(spark, release):
    files = release_files.find_year_files(spark, release, 2021)
    assert [(f.file_name, f.year, f.table) for f in files] == [("2021VAERSVAX.csv", 2021, "vax")]


def test_lenient_scan(spark, release):
    path = release_files.find_year_files(spark, release, 2021)[0].path
    rows = release_files.scan_csv_lenient(spark, path).orderBy("_line").collect()
    assert rows[0].asDict().keys() >= {"vaers_id", "line_no", "vax_dose_series", "note"}
    assert [r._line for r in rows] == [1, 2, 3, 4]
    assert rows[0].note == "caf x"                     # invalid byte dropped
    assert rows[0].vax_manu == "PFIZER\\BIONTECH"      # backslash kept
    assert rows[0].vax_dose_series is None             # N/A is missing
    assert rows[1].vax_manu == "MODERNA\\"             # field ending in a backslash
    assert rows[1].vax_dose_series == "2"
    assert rows[1].note == 'a "quoted", line\nbreak'
    assert rows[2].vax_type == "COVID19 " and rows[2].vax_dose_series == "UNK"
    assert rows[2].note == "  spaced  "
    assert rows[3].vax_dose_series is None and rows[3].note is None


def test_tag_file_names(spark):
    df = spark.createDataFrame([("2021VAERSVAX.csv",), ("2020VAERSDATA.csv",), ("2022VAERSSYMPTOMS.csv",)],
                               "file_name string")
    got = {tuple(r) for r in release_files.tag_from_filename(df).collect()}
    assert got == {("2021VAERSVAX.csv", 2021, "vax"), ("2020VAERSDATA.csv", 2020, "data"),
                   ("2022VAERSSYMPTOMS.csv", 2022, "symptoms")}


def test_ingest_types_and_repeat(spark, release, work_dir):
    store = Store(spark, f"{work_dir}/store", database="store_types")
    ingest_year(spark, release, 2021, 2022, store)
    types = dict(store.table("vax").dtypes)
    assert types["vaers_id"] == "bigint" and types["line_no"] == "bigint"
    assert types["vax_dose_series"] == "string" and types["year"] == "int"
    assert types["note"] == "string"
    first = sorted(tuple(r) for r in stored_rows(store).collect())
    report = ingest_year(spark, release, 2021, 2022, store)   # past year: skipped
    assert report.skipped == [("vax", 2021)]
    assert sorted(tuple(r) for r in stored_rows(store).collect()) == first
    ingest_year(spark, release, 2021, 2021, store)             # current year: replaced
    ingest_year(spark, release, 2021, 2021, store)
    assert sorted(tuple(r) for r in stored_rows(store).collect()) == first


VAX_DDL = "vaers_id bigint, year int, line_no bigint, vax_dose_series string"


def test_replace_year_keeps_other_years(spark, work_dir):
    store = Store(spark, f"{work_dir}/store", database="store_replace")
    rows = spark.createDataFrame([(1, 2020, 1, "1"), (2, 2021, 1, "2"), (3, 2022, 1, "3")], VAX_DDL)
    store.create_table("vax", rows)
    store.append_year("vax", rows)
    store.replace_year("vax", 2021, spark.createDataFrame([(9, 2021, 5, "UNK")], VAX_DDL))
    store.replace_year("vax", 2021, spark.createDataFrame([(9, 2021, 5, "UNK")], VAX_DDL))
    got = sorted(tuple(r) for r in store.table("vax").select("vaers_id", "year", "line_no", "vax_dose_series").collect())
    assert got == [(1, 2020, 1, "1"), (3, 2022, 1, "3"), (9, 2021, 5, "UNK")]
    store.replace_year("vax", 2022, spark.createDataFrame([], VAX_DDL))
    assert store.table("vax").filter("year = 2022").count() == 0
    assert store.table("vax").count() == 2


def test_append_by_name_rejects_unknown(spark, work_dir):
    store = Store(spark, f"{work_dir}/store", database="store_append")
    rows = spark.createDataFrame([(1, 2020, 1, "1")], VAX_DDL)
    store.create_table("vax", rows)
    store.append_year("vax", rows)
    reordered = spark.createDataFrame([("2", 2, 2021)], "vax_dose_series string, vaers_id bigint, year int")
    store.append_year("vax", reordered)
    with pytest.raises(ValueError):
        store.append_year("vax", rows.withColumn("extra", F.lit(1)))
    got = sorted(tuple(r) for r in store.table("vax").select("vaers_id", "year", "line_no", "vax_dose_series").collect())
    assert got == [(1, 2020, 1, "1"), (2, 2021, None, "2")]
