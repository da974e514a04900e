"""Result sinks read back exactly what was written."""

from __future__ import annotations

from aeflow.sources import results

DDL = "vax_manu string, v_adminby string, avg_onset double, cases bigint"
ROWS = [
    ("PFIZER\\BIONTECH", "Pharmacy", 1.5, 3),
    ("KESTREL PHARMA, LTD.", ' say "hi" ', None, 1),
    ("", None, 36500.0, 2),
    ("ends with backslash\\", "line\nbreak", 0.1, 4),
]


def test_csv_round_trip(spark, work_dir):
    df = spark.createDataFrame(ROWS, DDL)
    back = results.export_csv(df, f"{work_dir}/out.csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)
    header = open(next(p for p in __import__("glob").glob(f"{work_dir}/out.csv/part-*.csv"))).readline()
    assert header.strip() == "vax_manu,v_adminby,avg_onset,cases"


def test_snapshot_keeps_types_and_overwrites(spark, work_dir):
    df = spark.createDataFrame(ROWS, DDL)
    results.snapshot(df, f"{work_dir}/snap")
    back = results.snapshot(df.limit(2), f"{work_dir}/snap")
    assert back.schema == df.schema and back.count() == 2


def test_replace_table_reads_its_own_result(spark, work_dir):
    df = spark.createDataFrame(ROWS, DDL)
    results.replace_table(df, "io_stats", f"{work_dir}/stats")
    stored = spark.table("io_stats")
    again = results.replace_table(stored.filter("cases > 1"), "io_stats", f"{work_dir}/stats")
    assert sorted(r.cases for r in again.collect()) == [2, 3, 4]
