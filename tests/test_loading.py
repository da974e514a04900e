"""Parallel scans, damaged lines, column types, consistent versions, overwritten files, updated summaries."""

from __future__ import annotations

import csv
import datetime
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from aeflow.plans.ingest import ingest_file, ingest_year, problem_lines
from aeflow.plans.summary import summary_report
from aeflow.plans.summary_updates import summary_after_each_release
from aeflow.sources.release_files import ReleaseFile, scan_csv_lenient
from aeflow.sources.store import Store, inferred_types
from aeflow.streaming.changed_files import start_changed_ingest


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)
    return path


def test_one_file_is_read_by_many_tasks(spark, work_dir):
    rng = random.Random(3)
    pieces = ["\n", '"', ",", "word ", "é", "\\", "\n\n", " \n", '""', "line\n" * 40]
    rows = [[str(i), *("".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 60]))) for _ in range(2))] for i in range(700)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows([["VAERS_ID", " A ", "b"], *rows])
    path = _write(f"{work_dir}/long.csv", text.getvalue().replace("\n13,", "\n\n13,"))  # an empty line is no record
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # shorter than some records
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = scan_csv_lenient(spark, path)
        assert found.rdd.getNumPartitions() > 20
        got = sorted((r._line, r.vaers_id, r.a, r.b) for r in found.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(i + 1, r[0], r[1] or None, r[2] or None) for i, r in enumerate(rows)]


def test_a_past_year_already_held_is_skipped_unread(spark, work_dir):
    _write(f"{work_dir}/files/2020VAERSData/2020VAERSVAX.csv", "VAERS_ID,LINE_NO\n1,5\n")
    store = Store(spark, f"{work_dir}/store", "skipping_store")
    ingest_year(spark, f"{work_dir}/files", 2020, 2021, store)
    again = ReleaseFile(f"{work_dir}/gone/2020VAERSVAX.csv", "2020VAERSVAX.csv", 2020, "vax")
    assert ingest_file(spark, again, 2021, store).skipped == [("vax", 2020)]
    assert [tuple(r) for r in store.table("vax").collect()] == [(1, 5, 2020)]


def test_fields_are_cleaned_without_regular_expressions(spark, work_dir):
    path = f"{work_dir}/odd.csv"
    with open(path, "wb") as out:  # invalid bytes made up for the test
        out.write(b"VAERS_ID,A,B\n1,caf\xe9 x,N\xe9A\n2,\xe9, NA\n3,NaN,\"\"\n")
    found = scan_csv_lenient(spark, path)
    assert [tuple(r) for r in found.orderBy("_line").collect()] == [
        ("1", "caf x", None, 1), ("2", None, " NA", 2), ("3", None, None, 3)]
    # One for the carriage return of a record; one for each field would take most of a load's time.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") <= 1


def test_stored_lines_and_lines_kept_apart_add_up(spark, work_dir):
    lines = ["1,5,COVID19,A,1", "X2,5,COVID19,A,1", "3,five,COVID19,A,1", '4,5,"COVID19, or so",A,1,extra',
             "5,5,COVID19,A", ",,,,", "7,NA,COVID19,A,1"]
    path = f"{work_dir}/files/2021VAERSData/2021VAERSVAX.csv"
    _write(path, "VAERS_ID,LINE_NO,VAX_TYPE,VAX_MANU,VAX_DOSE_SERIES\r\n" + "\r\n".join(lines))
    store = Store(spark, f"{work_dir}/store", "damaged_store")
    for _ in range(2):
        report = ingest_year(spark, f"{work_dir}/files", 2021, 2021, store)
        assert report.problems == {"2021VAERSVAX.csv": 4}
        problems = {r.line: r for r in problem_lines(store).collect()}
        assert {n: (r.vaers_id, r.problem, r.stored, r.record) for n, r in problems.items()} == {
            2: ("X2", "id", False, lines[1]), 3: ("3", "measure", True, lines[2]),
            4: ("4", "surplus", False, lines[3]), 5: ("5", "missing", True, lines[4])}
        stored = sorted(map(tuple, store.table("vax").collect()), key=str)
        assert stored == sorted([(1, 5, "COVID19", "A", "1", 2021), (3, None, "COVID19", "A", "1", 2021),
                                 (5, 5, "COVID19", "A", None, 2021), (None, None, None, None, None, 2021),
                                 (7, None, "COVID19", "A", "1", 2021)], key=str)
        assert len(stored) + sum(not r.stored for r in problems.values()) == len(lines)
    # A sound file of the same year leaves no problems behind.
    _write(path, "VAERS_ID,LINE_NO,VAX_TYPE,VAX_MANU,VAX_DOSE_SERIES\n1,5,COVID19,A,1\n")
    ingest_year(spark, f"{work_dir}/files", 2021, 2021, store)
    assert problem_lines(store).count() == 0 and store.table("vax").count() == 1


def test_types_that_texts_show(spark):
    columns = {"whole": ["1", "-2"], "decimal": ["1", "2.50"], "gaps": ["1", None], "text": ["1", "1d"],
               "none": [None, None], "large": ["1", "9" * 30], "spaced": ["1", " 2"]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    assert inferred_types(df, list(columns)) == {
        "whole": "bigint", "decimal": "double", "gaps": "double", "text": "string", "none": "string",
        "large": "double", "spaced": "string"}
    assert set(inferred_types(df.limit(0), ["whole"]).values()) == {"string"}


def test_readers_see_a_whole_version(spark, work_dir):
    rows = spark.createDataFrame([(1, 2021), (2, 2022)], "vaers_id long, year int")
    writer, reader = (Store(spark, f"{work_dir}/store", f"{name}_store") for name in ("writing", "reading"))

    def load(ids):
        for name in ("data", "vax"):
            writer.create_table(name, rows)
            for year in (2021, 2022):
                writer.replace_year(name, year, rows.withColumn("vaers_id", F.col("vaers_id") + ids))
                yield {n: sorted(r.vaers_id for r in reader.table(n).collect()) for n in ("data", "vax") if reader.exists(n)}

    with writer.one_version():
        assert list(load(0)) == [{}] * 4
    old = reader.table("vax")
    with pytest.raises(RuntimeError), writer.one_version():
        next(load(10))
        raise RuntimeError("stopped")
    with writer.one_version():
        assert list(load(20)) == [{"data": [1, 2], "vax": [1, 2]}] * 4
    assert sorted(r.vaers_id for r in reader.table("vax").collect()) == [21, 22]
    assert sorted(r.vaers_id for r in old.collect()) == [1, 2]
    assert sorted(r.vaers_id for r in spark.table(writer.qualified("vax")).where("year = 2022").collect()) == [22]
    assert len(writer.unused_folders()) == 4


def test_overwritten_files_are_loaded_again(spark, work_dir):
    store, path = Store(spark, f"{work_dir}/store", "changed_store"), f"{work_dir}/files/2022VAERSData/2022VAERSVAX.csv"
    versions = []
    for ids in ([1], [1, 2, 3], [1, 2, 3], [4]):  # longer, unchanged, shorter
        if not versions or ids != versions[-1][0]:
            _write(path, "VAERS_ID\n" + "".join(f"{i}\n" for i in ids))
        start_changed_ingest(spark, f"{work_dir}/files", store, 2022, f"{work_dir}/checkpoint").awaitTermination()
        assert sorted(r.vaers_id for r in store.table("vax").collect()) == ids
        versions.append((ids, store.table("vax").inputFiles()))
    assert versions[1][1] == versions[2][1]  # not loaded again


def test_updated_summaries_equal_full_ones(spark):
    rng = random.Random(8)
    times = [datetime.datetime(2022, m, 1) for m in (1, 2, 3)]
    years = {times[0]: [2020, 2021], times[1]: [2021, 2022], times[2]: [2020]}
    vaccines, reports = [], []
    for time, held in years.items():
        for i in range(60):
            vaccines.append((rng.randrange(40), rng.choice(held), time, "COVID19", rng.choice(["A", None]), rng.choice("12")))
            if time != times[1]:  # this release has no report lines
                reports.append((rng.randrange(40), rng.choice(held), time, "PVT", "01/01/2021",
                                float(rng.choice([0, 3, 44000])), rng.choice([None, 30.5, 60.0])))
    vaccines = spark.createDataFrame(vaccines, "vaers_id long, year int, released_at timestamp, vax_type string, "
                                               "vax_manu string, vax_dose_series string")
    reports = spark.createDataFrame(reports, "vaers_id long, year int, released_at timestamp, v_adminby string, "
                                             "vax_date string, numdays double, age_yrs double")
    found = summary_after_each_release(vaccines, reports).collect()
    for time in times:
        held = []
        for table in (vaccines, reports):
            rows = [r for r in table.collect() if r.released_at <= time]
            held.append(spark.createDataFrame([r for r in rows if r.released_at == max(
                other.released_at for other in rows if other.year == r.year)], table.schema))
        want = {(r.vax_manu, r.vax_dose_series, r.v_adminby): r for r in summary_report(*held).collect()}
        got = {(r.vax_manu, r.vax_dose_series, r.v_adminby): r for r in found if r.released_at == time}
        assert got.keys() == want.keys() and got
        for key, row in want.items():
            assert got[key].cases == row.cases
            for c in ("avg_onset", "std_onset", "avg_age", "std_age"):
                assert got[key][c] == (None if row[c] is None else pytest.approx(row[c]))
