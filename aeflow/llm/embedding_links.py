"""Link embeddings of high cosine similarity by an exact subspace pigeonhole join.

Unit vectors of cosine c lie at squared distance 2 - 2c.  Vectors are rotated
by a fixed random rotation, so that the distance spreads over all coordinates,
and split into blocks.  If two vectors are close, then in some block their
squared distance is at most that block's share of the limit.  So every block is
range-joined on its own under its share, and what any block finds is verified
on the original numbers in double precision.

The range join deals vectors into bins along the block's first coordinate; a
vector visits each bin that its range touches.  Crowded bins are split into
chunks and every chunk meets every other, so a task holds two chunks at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeflow.llm.shared import stored
from aeflow.operators.components import connected_components

BLOCKS = 4
CHUNK = 4096
"""Vectors of one side that a task compares at once."""
_ROUNDING = 1e-4


def rotation(dim: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(dim).normal(size=(dim, dim)))
    return q * np.sign(np.diag(r))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _binned(vectors: DataFrame, reach: float) -> DataFrame:
    """(row, vec_id, label, dim, vector, block, bin, home) for each bin that a vector visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {k: [] for k in ("at", "dim", "vector", "block", "bin", "home")}
            vectors = batch.column("embedding")
            sizes = np.asarray(pa.compute.list_value_length(vectors))
            for dim in np.unique(sizes):
                at = np.flatnonzero(sizes == dim)
                x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                x = x.reshape(-1, dim)
                turned = _unit(x) @ rotation(dim)
                width = reach / np.sqrt(min(BLOCKS, dim))
                for block, columns in enumerate(np.array_split(np.arange(dim), min(BLOCKS, dim))):
                    place = turned[:, columns[0]]
                    home = np.floor(place / (2 * width)).astype(np.int64)
                    for step in (-1, 0, 1):
                        edge = np.where(step < 0, home, home + 1) * 2 * width
                        visits = np.flatnonzero((step == 0) | (np.abs(place - edge) <= width * (1 + _ROUNDING)))
                        rows["at"].append(at[visits])
                        rows["dim"].append(np.full(len(visits), dim))
                        rows["vector"].extend(v.tobytes() for v in x[visits])
                        rows["block"].append(np.full(len(visits), block))
                        rows["bin"].append(home[visits] + step)
                        rows["home"].append(np.full(len(visits), step == 0))
            if not rows["at"]:
                continue
            at = pa.array(np.concatenate(rows["at"]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in ("row", "vec_id", "label")),
                 *(pa.array(np.concatenate(rows[c])).cast(pa.int32()) for c in ("dim", "block")),
                 pa.array(np.concatenate(rows["bin"])), pa.array(np.concatenate(rows["home"])),
                 pa.array(rows["vector"], pa.binary())],
                ["row", "vec_id", "label", "dim", "block", "bin", "home", "vector"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("row", "vec_id", "label", "embedding").mapInArrow(
        run, f"row long, vec_id long, label {label}, dim int, block int, bin long, home boolean, vector binary")


def _block_distances(difference: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Squared length of each difference within one block, given the block's columns of the rotation.

    Summed coordinate by coordinate, so that a pair gets the same number in every task.
    """
    turned = np.zeros((len(difference), turn.shape[1]))
    for place, row in zip(difference.T, turn):
        turned += place[:, None] * row
    return (turned**2).sum(axis=1)


def _links_of(table: pa.Table, least_cosine: float) -> pa.Table:
    """Links between the home vectors and the visitors of one pair of chunks.

    One row (row, n_links) per linked home vector, and rows (a, b) of vec_ids
    that connect the linked vectors like all their links do.
    """
    dim, block = table.column("dim")[0].as_py(), table.column("block")[0].as_py()
    x = np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(-1, dim)
    row, vec_id = table.column("row").to_numpy(), table.column("vec_id").to_numpy()
    is_home, is_visitor = (table.column(c).to_numpy() for c in ("as_home", "as_visitor"))
    unit = _unit(x)
    blocks = np.array_split(np.arange(dim), min(BLOCKS, dim))
    # A pair belongs to the first block in which it lies within the budget.  Bins and the
    # first filter reach a little further, so that block is sure to meet it.
    budget = (2 - 2 * least_cosine) / len(blocks) * (1 + 1e-6)
    turns = [rotation(dim)[:, columns] for columns in blocks]
    mine = (unit @ turns[block]).astype(np.float32)
    squares = (mine**2).sum(axis=1)
    home, visitor = np.flatnonzero(is_home), np.flatnonzero(is_visitor)
    found = []
    for i in range(0, len(home), 512):
        h = home[i:i + 512]
        gap = squares[h][:, None] + squares[visitor] - 2 * (mine[h] @ mine[visitor].T)
        a, b = np.nonzero(gap <= budget + _ROUNDING)
        a, b = h[a], visitor[b]
        linked = (row[a] != row[b]) & (np.einsum("ij,ij->i", unit[a], unit[b]) >= least_cosine)
        a, b = a[linked], b[linked]
        for i, turn in enumerate(turns[:block + 1]):
            within = _block_distances(unit[a] - unit[b], turn) <= budget
            a, b = (a[within], b[within]) if i == block else (a[~within], b[~within])
        found.append((a, b))
    a, b = (np.concatenate(side) if found else np.empty(0, np.int64) for side in zip(*found))
    counts = np.bincount(a, minlength=len(row))
    # Of all links keep a star for each connected part.
    least = np.arange(len(row))
    while len(a):
        low = np.minimum(least[a], least[b])
        before = least.copy()
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
        if (least == before).all():
            break
    some, tied = np.flatnonzero(counts), np.flatnonzero(least != np.arange(len(row)))
    none = pa.nulls(len(tied), pa.int64())
    return pa.table({
        "row": pa.concat_arrays([pa.array(row[some]), none]), "n_links": pa.concat_arrays([pa.array(counts[some]), none]),
        "a": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(vec_id[tied])]),
        "b": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(vec_id[least[tied]])])})


def link_embeddings(embeddings: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``embeddings`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal, they are equally long and
    their cosine is at least ``least_cosine``.  Rows whose label, vector or id
    is null, whose vector is zero, empty or holds a null or a number that is not
    finite are linked with nothing.  Repeated rows count as vectors of their
    own.  ``component_id`` is the smallest vec_id that links lead to.
    """
    value = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size(value) > 0)
              & F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
              & F.exists(value, lambda v: v != 0))
    rows = stored(embeddings.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "embedding",
                                    F.coalesce(usable, F.lit(False)).alias("usable")), "vectors")
    binned = stored(_binned(rows.where("usable"), float(np.sqrt(2 - 2 * least_cosine))), "binned-vectors")
    place = ["label", "dim", "block", "bin"]
    chunks = binned.groupBy(*place).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("n"),
                                        F.max("home").alias("lived_in")).where("lived_in")
    chunk = F.pmod(F.xxhash64("row"), F.col("n")).cast("int")
    every = F.sequence(F.lit(0), F.col("n") - 1)
    # A vector stands in its own bin both as the one visited and as a visitor.
    as_home = F.transform(every, lambda other: F.struct(chunk.alias("i"), other.alias("j")))
    as_visitor = F.transform(every, lambda other: F.struct(other.alias("i"), chunk.alias("j")))
    meets = F.array_distinct(F.concat(F.when(F.col("home"), as_home).otherwise(F.array()), as_visitor))
    dealt = (binned.join(chunks, place).withColumn("chunk", chunk).withColumn("pair", F.explode(meets))
             .select(*place, "row", "vec_id", "vector", F.col("pair.i").alias("i"), F.col("pair.j").alias("j"),
                     (F.col("home") & (F.col("chunk") == F.col("pair.i"))).alias("as_home"),
                     (F.col("chunk") == F.col("pair.j")).alias("as_visitor")))
    found = stored(dealt.groupBy(*place, "i", "j").applyInArrow(
        lambda t: _links_of(t, least_cosine), "row long, n_links long, a long, b long"), "embedding-links")
    counts = found.where("row is not null").groupBy("row").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(found.where("a is not null").select("a", "b"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.select("row", "vec_id").join(counts, "row", "left")
            .join(classes, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
