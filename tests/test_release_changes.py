"""What a new release changed, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

from aeflow.operators.releases import release_changes

OLDEST, OLD, NEW = (datetime(2022, m, 1) for m in (1, 2, 3))


def test_release_changes(spark):
    rows = [
        (1, 2022, OLD, 1, "a", None), (1, 2022, NEW, 9, "a", None), (1, 2022, NEW, 10, "a", None),
        (2, 2022, OLD, 2, "a", None), (2, 2022, NEW, 2, None, "a"),
        (3, 2022, OLD, 3, "a", "b"), (4, 2022, NEW, 4, "a", "b"), (5, 2022, OLDEST, 5, "a", "b"),
        # The same values in each column, paired in another way.
        (6, 2022, OLD, 6, "a", "x"), (6, 2022, OLD, 7, "b", "y"), (6, 2022, NEW, 6, "a", "y"), (6, 2022, NEW, 7, "b", "x"),
        (7, 2022, OLD, 8, "", "x"), (7, 2022, NEW, 8, None, "x"), (8, 2021, OLD, 1, "a", "b"),
    ]
    df = spark.createDataFrame(rows, "vaers_id long, year int, released_at timestamp, line_no long, lot string, dose string")
    got = {r.vaers_id: (r.change, r.changed_columns) for r in release_changes({"vax": df}).collect()}
    assert got == {2: ("changed", "dose,lot"), 3: ("removed", None), 4: ("added", None), 6: ("changed", ""),
                   7: ("changed", "lot")}
