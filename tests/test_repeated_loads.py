"""Loads that stop and run again, late files, reopened stores and the monthly trend."""

from __future__ import annotations

import datetime
import os
import time

import pytest

from aeflow.plans.ingest import ingest_year
from aeflow.plans.summary import cohort_trend
from aeflow.sources.sql_tables import sql_over_tables
from aeflow.sources.store import Store
from aeflow.streaming.cohort_cases import run_cohort_cases
from aeflow.streaming.release_files import start_release_ingest

LINES = "VAERS_ID,VAX_TYPE,VAX_MANU\n1,COVID19,A\n2,COVID19,B\n"


def _release(folder, year, days_old=0):
    os.makedirs(f"{folder}/{year}VAERSData", exist_ok=True)
    path = f"{folder}/{year}VAERSData/{year}VAERSVAX.csv"
    with open(path, "w") as out:
        out.write(LINES)
    then = time.time() - days_old * 86400
    os.utime(path, (then, then))


def test_past_year_stopped_before_registration_is_not_doubled(spark, work_dir, monkeypatch):
    _release(f"{work_dir}/files", 2020)
    store = Store(spark, f"{work_dir}/store", "stopped_store")

    def stop(self, name):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "_refresh", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest_year(spark, f"{work_dir}/files", 2020, 2022, store)
    ingest_year(spark, f"{work_dir}/files", 2020, 2022, store)
    assert store.table("vax").count() == 2


def test_new_session_finds_stored_tables(spark, work_dir):
    _release(f"{work_dir}/files", 2020)
    ingest_year(spark, f"{work_dir}/files", 2020, 2022, Store(spark, f"{work_dir}/store", "first_store"))
    reopened = Store(spark, f"{work_dir}/store", "second_store")
    reopened.require(["vax"])
    assert reopened.years("vax") == {2020} and reopened.table("vax").count() == 2


def test_watched_folder_takes_late_files(spark, work_dir):
    store = Store(spark, f"{work_dir}/store", "late_store")
    for year, days_old in ((2021, 0), (2020, 30)):
        _release(f"{work_dir}/files", year, days_old)
        start_release_ingest(spark, f"{work_dir}/files", store, 2022, f"{work_dir}/checkpoint").awaitTermination()
    assert store.years("vax") == {2020, 2021}


def test_running_counts_take_late_files(spark, work_dir):
    line = spark.createDataFrame([(1, 2021, 1, "COVID19", "A", "1"), (2, 2021, 2, "COVID19", "A", "1")],
                                 "vaers_id long, year int, line_no long, vax_type string, vax_manu string, vax_dose_series string")
    line.coalesce(1).write.parquet(f"{work_dir}/vaccines")
    counts = []
    for report, days_old in ((1, 0), (2, 30)):
        before = set(os.listdir(f"{work_dir}/reports")) if counts else set()
        spark.createDataFrame([(report, "PVT", "01/02/2021", 1.0, 40.0)],
                              "vaers_id long, v_adminby string, vax_date string, numdays double, age_yrs double"
                              ).coalesce(1).write.mode("append").parquet(f"{work_dir}/reports")
        then = time.time() - days_old * 86400
        for name in set(os.listdir(f"{work_dir}/reports")) - before:
            os.utime(f"{work_dir}/reports/{name}", (then, then))
        rows = run_cohort_cases(spark, f"{work_dir}/vaccines", f"{work_dir}/reports", f"{work_dir}/work").collect()
        counts.append(sum(r.cases for r in rows))
    assert counts == [1, 2]


def test_sql_names_the_missing_table(spark):
    for name in ("data", "vax"):
        spark.range(1).createOrReplaceTempView(name)
    spark.catalog.dropTempView("symptoms")
    with pytest.raises(LookupError, match="symptoms"):
        sql_over_tables(spark, "SELECT 1", {})


def test_trend_counts_unreadable_dates_without_month(spark):
    rows = [("A", "1", d) for d in ("01/05/2021", "01/31/2021", "02/30/2021", "2/3/2021", "x", None, "12/01/1999")]
    got = cohort_trend(spark.createDataFrame(rows, "vax_manu string, vax_dose_series string, vax_date string")).collect()
    assert {r.month: r.cases for r in got} == {
        datetime.date(2021, 1, 1): 2, None: 4, datetime.date(1999, 12, 1): 1}
