"""Each analysis with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import duckdb
import pytest

from aeflow import jobs, reference_sql
from tests.compare import assert_same_rows

TABLES = ("reports", "report_vaccines", "report_symptoms")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def data_dirs():
    root = os.environ["TEST_DATA_DIR"]
    dirs = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("tables_dir", data_dirs(), ids=os.path.basename)
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, name, tables_dir):
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck_rows(tables_dir, reference_sql.sql_for(name))
    assert_same_rows([tuple(r) for r in df.collect()], expected)
