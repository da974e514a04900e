"""Mined hard negatives against a search of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from aeflow.llm.hard_negatives import LARGEST_NORM, _angles, _directions, mine, score_bounds

VECTORS = "vec_id long, embedding array<float>, label int, row string, score int"


def _expected(rows, is_anchor):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    usable = [r for r in usable if math.hypot(*r[1]) < LARGEST_NORM]
    found = []
    for at, (anchor, x, label) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other == label)
                        for k, (i, y, other) in enumerate(usable) if k != at)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fitting = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1)]
    return sorted(found)


def test_mined_rows_equal_a_search_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * rng.choice([0.5, 1, 3]) + rng.normal(size=8) * 0.3).tolist(), int(rng.integers(3)), "", 1)
            for i in range(600)]
    rows += [(600 + i, rows[20][1], i % 3, "", 1) for i in range(60)]  # ties
    odd = [None, [], [0.0] * 8, [0.001] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] * 8, [3e38] * 8, [1.0] * 3, [-2.0] * 8]
    rows += [(700 + i, v, 1, None, None) for i, v in enumerate(odd * 2)]
    rows += [(800, [1.0] * 8, None, None, 1), (None, [1.0] * 8, 1, None, 1), (900, [1.0] * 8, 7, "", 1)]
    rows += [(40, rows[40][1], rows[40][2], "", 1)]  # a repeated row
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = mine(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == _expected(rows, lambda i: i % 20 == 0)


def test_empty_table_and_no_anchor(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1, "", 1)], VECTORS)
    assert mine(vectors.limit(0), F.lit(True)).count() == 0
    assert mine(vectors, F.lit(False)).count() == 0


def test_bounds_hold_every_score_and_leave_some_out():
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(400, 6)) * 100 + 300 * rng.choice([-1, 1], size=(400, 1)))
    angles, norms = _angles(x, _directions(x)), np.linalg.norm(x, axis=1)
    left_out = 0
    for k in range(0, 400, 4):
        run = slice(k, k + 4)
        least, most = score_bounds(angles, norms, angles[run].min(axis=0), angles[run].max(axis=0),
                                   norms[run].min(), norms[run].max())
        scores = x @ x[run].T
        assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()
        left_out += (most < 0).sum()
    assert left_out > 0
