"""Hard negatives for contrastive training, by angular triangle filtering.

For an anchor, its positives are the vectors of its own label that score highest,
and the hard negatives of a positive are vectors of other labels that score almost
as high as the positive, but no higher.  Scores are inner products of vectors whose
components are rounded down to whole steps, so they are exact.

Every vector stores its angles to a few reference directions.  By the triangle
inequality, two vectors whose angles to one direction are a and b lie between |a - b|
and a + b apart, so stored angles and norms bound a score without computing it.
Vectors are sorted by direction and handled in runs; a run is scored against an
anchor only where the bounds, widened for rounding, overlap what the anchor seeks.

Anchors are a stated part of the rows and are compared with all rows, in blocks:
each task holds ``SLAB`` rows and reads the anchors in chunks from shared files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.shared import open_file, stored

SAMPLE = 2048
"""Vectors from which the reference directions are chosen; any choice gives the same results."""
DIRECTIONS = 16
RUN = 512
SLAB = 65_536
CHUNK = 1024
"""Vectors whose bounds are taken together, rows that a task holds, and anchors that it holds beside them."""
LARGEST_NORM = 2.0**27
"""Longer vectors, in steps, take no part: multiples of their scores could exceed a long."""
_ANY = 2**62
_ROUNDING = 1e-6


def _matrix(vectors: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are padded with zeros."""
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))), kind)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-numbered rows, exact."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = np.sqrt((a**2).sum(axis=1).max(initial=0) * (b**2).sum(axis=1).max(initial=0))
    if largest < 2**52:  # every partial sum is then a whole number that a double holds
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _directions(sample: np.ndarray) -> np.ndarray:
    """Vectors of the sample that lie far apart, each the farthest from those before it."""
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    unit = (sample / np.where(norms > 0, norms, 1))[norms[:, 0] > 0]
    if not len(unit):
        return np.ones((1, sample.shape[1])) / np.sqrt(sample.shape[1])
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(DIRECTIONS, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _angles(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    width = min(x.shape[1], directions.shape[1])
    norms = np.linalg.norm(x, axis=1, keepdims=True)
    return np.arccos(np.clip(x[:, :width] @ directions[:, :width].T / np.where(norms > 0, norms, 1), -1, 1))


def score_bounds(angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray,
                 shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector of a run.

    The run's angles to each direction lie between ``low`` and ``high``, its norms
    between ``shortest`` and ``longest``.
    """
    nearest = np.maximum(np.maximum(angles - high, low - angles), 0).max(axis=1)
    farthest = np.minimum(np.minimum(angles + high, 2 * np.pi - angles - low), np.pi).min(axis=1)
    most, least = np.cos(nearest) + _ROUNDING, np.cos(np.maximum(farthest, nearest)) - _ROUNDING
    return (norms * np.where(least < 0, longest, shortest) * least - 1,
            norms * np.where(most > 0, longest, shortest) * most + 1)


def _best(found: dict[str, np.ndarray], keep: int) -> dict[str, np.ndarray]:
    """The ``keep`` first rows of each goal: higher scores first, then smaller vec_id."""
    order = np.lexsort((found["row"], found["vec_id"], -found["score"], found["goal"]))
    goal = found["goal"][order]
    place = np.arange(len(goal)) - np.searchsorted(goal, goal)
    return {k: v[order][place < keep] for k, v in found.items()}


def _search(rows: dict[str, np.ndarray], anchors: dict[str, np.ndarray], keep: int, same_label: bool) -> dict:
    """Each goal's ``keep`` best rows among these.

    A goal belongs to an anchor and seeks scores from ``low`` to ``high``; anchor i
    has the goals i * g to i * g + g - 1, g being the number of columns of ``low``.
    """
    low, high = anchors["low"], anchors["high"]
    goals = low.shape[1]
    found = {k: np.empty(0, np.int64) for k in ("goal", "score", "vec_id", "row")}
    enough = low.copy()
    for a in range(0, len(rows["row"]), RUN):
        run = {k: v[a:a + RUN] for k, v in rows.items()}
        least, most = score_bounds(anchors["angles"], anchors["norm"], run["angles"].min(axis=0),
                                   run["angles"].max(axis=0), run["norm"].min(), run["norm"].max())
        sought = (most[:, None] >= enough) & (least[:, None] <= high) & (low <= high)
        asking = np.flatnonzero(sought.any(axis=1))
        if not len(asking):
            continue
        scores = _product(anchors["vector"][asking], run["vector"])
        fits = (anchors["label"][asking, None] == run["label"]) == same_label
        fits &= anchors["row"][asking, None] != run["row"]
        parts = [found]
        for g in range(goals):
            hit = fits & (scores >= enough[asking, g, None]) & (scores <= high[asking, g, None])
            if hit.shape[1] > keep:
                ranked = np.where(hit, scores, -_ANY)
                hit &= scores >= np.partition(ranked, -keep, axis=1)[:, -keep, None]
            i, j = np.nonzero(hit)
            parts.append({"goal": asking[i] * goals + g, "score": scores[i, j], "vec_id": run["vec_id"][j],
                          "row": run["row"][j]})
        found = _best({k: np.concatenate([p[k] for p in parts]) for k in found}, keep)
        # A goal with all its rows found asks only for what could still enter among them.
        full, n = np.unique(found["goal"], return_counts=True)
        last = np.searchsorted(found["goal"], full, "right") - 1
        enough.reshape(-1)[full[n == keep]] = found["score"][last[n == keep]]
    return found


def _columns(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    def column(name: str) -> pa.Array:
        found = table.column(name)
        return pa.concat_arrays(found.chunks) if isinstance(found, pa.ChunkedArray) else found

    out = {k: np.asarray(column(k)) for k in ("row", "vec_id", "label", "norm")}
    out |= {k: _matrix(column(k)) for k in ("vector", "angles")}
    for bound in ("low", "high"):
        if bound in table.schema.names:
            out[bound] = _matrix(column(bound), np.int64)
    return out


def _best_of_all(rows: DataFrame, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """(anchor, anchor_id, goal, score, vec_id, row, rank): the ``keep`` best rows of each anchor's goals."""
    files = [file.rsplit("/", 1) for file in anchors.inputFiles()]

    def searched(slab: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _columns(pa.Table.from_batches(slab))
        for folder, name in files:
            file = pa.parquet.ParquetFile(pa.BufferReader(pa.py_buffer(open_file(folder, name))))
            for chunk in file.iter_batches(CHUNK):
                asked = _columns(chunk)
                found = _search(held, asked, keep, same_label)
                anchor, goal = np.divmod(found.pop("goal"), asked["low"].shape[1])
                yield pa.RecordBatch.from_pydict({"anchor": asked["row"][anchor], "anchor_id": asked["vec_id"][anchor],
                                                  "goal": goal, **found})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, size = [], 0
        for batch in batches:
            slab.append(batch)
            size += batch.num_rows
            if size >= SLAB:
                yield from searched(slab)
                slab, size = [], 0
        if size:
            yield from searched(slab)

    found = rows.mapInArrow(run, "anchor long, anchor_id long, goal long, score long, vec_id long, row long")
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _prepared(vectors: DataFrame, is_anchor: Column, steps: int) -> DataFrame:
    """(row, vec_id, label, is_anchor, vector, norm, angles) of all usable rows, sorted by direction."""
    value = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull()
              & F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)))
    whole = F.transform(value, lambda v: F.floor(v.cast("double") * steps).cast("double"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))
    rows = vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), whole.alias("vector"))
    rows = rows.withColumn("norm", norm).where(F.col("norm") < LARGEST_NORM)
    sample = rows.orderBy(F.xxhash64("vec_id"), "row").limit(SAMPLE).select("vector").toArrow().column("vector")
    directions = _directions(_matrix(sample.combine_chunks()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column("vector")), directions)
            ends = np.arange(len(angles) + 1, dtype=np.int32) * angles.shape[1]
            yield (batch.append_column("angles", pa.ListArray.from_arrays(ends, angles.ravel()))
                   .append_column("direction", pa.array(angles.argmin(axis=1)))
                   .append_column("angle", pa.array(angles.min(axis=1))))

    fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    angled = stored(rows.mapInArrow(run, f"{fields}, angles array<double>, direction long, angle double"), "angles")
    # A fixed number of parts, as the work of a part grows with the anchors and not with its size.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = ["direction", "angle", "row"]
    return stored(angled.repartitionByRange(parts, *by).sortWithinPartitions(*by).drop("direction", "angle"), "vectors")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         steps: int = 256) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, label, embedding) for each positive of each anchor.

    Components become ``floor(steps * x)``; a score is their inner product, higher
    ones come first, equal ones by smaller vec_id.  An anchor's positives are its
    first other rows of the same label; the negatives of a positive are the first
    rows of other labels that score at least ``least_percent`` of the positive's
    score and at most that score.  Returns (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score), without a row for positives that
    have no such negative.

    Rows whose id, label or vector is null, or that hold a null or a number that is
    not finite, take no part, nor do vectors longer than ``LARGEST_NORM`` steps.
    Shorter vectors count as padded with zeros, repeated rows as rows of their own.
    Labels are whole numbers.  An empty table gives no rows.
    """
    rows = _prepared(vectors, is_anchor, steps)
    anchors = rows.where("is_anchor")
    anywhere = stored(anchors.withColumn("low", F.array(F.lit(-_ANY))).withColumn("high", F.array(F.lit(_ANY))), "anchors")
    best = stored(_best_of_all(rows, anywhere, positives, same_label=True), "positives").select(
        "anchor", (F.col("rank") - 1).cast("long").alias("goal"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    share = F.col("positive_score") * least_percent
    least = F.when(share > 0, F.expr(f"(positive_score * {least_percent} + 99) div 100")).otherwise(
        F.expr(f"positive_score * {least_percent} div 100"))
    bounds = [F.max(F.when(F.col("goal") == i, bound)) for bound in (least, F.col("positive_score"))
              for i in range(positives)]
    # A positive that an anchor lacks seeks nothing: from 1 to 0.
    low = F.array(*[F.coalesce(b, F.lit(1)) for b in bounds[:positives]])
    high = F.array(*[F.coalesce(b, F.lit(0)) for b in bounds[positives:]])
    windows = best.groupBy("anchor").agg(low.alias("low"), high.alias("high"))
    asking = stored(anchors.join(windows, F.col("row") == F.col("anchor")).drop("anchor"), "anchors")
    return (_best_of_all(rows, asking, negatives, same_label=False).join(best, ["anchor", "goal"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
