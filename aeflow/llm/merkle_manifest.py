"""A Merkle tree over a table of documents, and a proof for every one of them.

Every document becomes a leaf, the digest of its fields.  The leaves of a source
form a tree in ascending doc_id order, whose top is the source's subroot; the
subroots form a tree in source order, whose top is the root.  A tree joins each
run of ``RUN`` neighbours into the digest of their digests, level by level, until
one node is left.  Whoever knows the root can check a copy of a single document
with its proof, the digests of the neighbours met on the way up.

Levels are stored as node rows that name their parent.  Proofs are handed down from
the root: each level puts its own neighbours in front of what its parents hold, so
the many leaves move once, however high the tree.  Every leaf then recomputes the
root from its copy and its proof.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.shared import stored
from aeflow.session import new_work_dir

RUN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """A stored tree: the levels of the sources' trees, those of the tree over them, and the root."""

    sources: list[DataFrame]
    """The leaves come first."""
    subroots: list[DataFrame]
    """The sources' subroots come first."""
    root: str | None
    """None for an empty table."""


def leaf_digest(text: Column | None = None) -> Column:
    """SHA-256 over the fields of a document, each ``-`` if null, else its UTF-8 length, ``:`` and value.

    ``text`` may stand in for the document's own text.
    """
    values = [text if c == "text" and text is not None else F.col(c).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``place``, a row's number from 0 in its group, and ``n``, the group's size.

    Also adds ``leaf``, a number of its own for every row, and ``opened``, that of
    the group's first row.  Rows are sorted across the whole table and numbered
    within partitions; only counts per partition and group are summed up, so a
    group may hold any share of the rows.
    """
    by = [*group, *order]
    placed = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("leaf", F.monotonically_increasing_id()), "merkle-order")
    placed = placed.withColumn("part", F.shiftright("leaf", 33))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(*group, "part").agg(F.min("leaf").alias("first"), F.count("*").alias("rows"))
    runs = runs.select(*[F.col(c).alias(f"run_{c}") for c in (*group, "part")],
                       (F.col("first") - F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("shift"),
                       F.sum("rows").over(whole).alias("n"), F.min("first").over(whole).alias("opened"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"run_{c}")) for c in (*group, "part")])
    return placed.join(runs, same).select(*rows.columns, "leaf", "opened", "n",
                                          (F.col("leaf") - F.col("shift")).alias("place"))


def _text(digests: Column) -> Column:
    """Digests as lowercase hex."""
    return F.lower(F.hex(digests))


def _joined(*digests: Column) -> Column:
    """The digest of digests; they are hashed as text and stored as bytes."""
    return F.unhex(F.sha2(_text(F.concat(*digests)), 256))


def _grow(rows: DataFrame, folder: str) -> list[DataFrame]:
    """Write all levels of the trees in ``rows`` and return them.

    ``rows`` holds (tree, n, place, first, digest): a node's tree, the number of
    nodes of its level, its place among them, the number of the first leaf below it
    and its digest.  Further columns stay with the lowest level.  Levels also hold
    ``parent``, the first leaf below the node's parent, and the digests of the
    neighbours ``before`` and ``after`` the node.  A tree's top is alone in its level.
    """
    run = Window.partitionBy("tree", F.floor(F.col("place") / RUN)).orderBy("place")
    widest, levels = rows.agg(F.max("n")).first()[0] or 0, []
    while not levels or widest > 1:
        before = [F.coalesce(F.lag("digest", i).over(run), F.lit(b"")) for i in range(RUN - 1, 0, -1)]
        after = [F.coalesce(F.lead("digest", i).over(run), F.lit(b"")) for i in range(1, RUN)]
        levels.append(_written(rows.withColumn("parent", F.first("first").over(run)).withColumn("before", F.concat(*before))
                               .withColumn("after", F.concat(*after)), f"{folder}/{len(levels)}"))
        widest = widest if len(levels) == 1 else -(-widest // RUN)
        rows = levels[-1].where((F.col("n") > 1) & (F.col("place") % RUN == 0)).select(
            "tree", F.ceil(F.col("n") / RUN).alias("n"), F.floor(F.col("place") / RUN).alias("place"), "first",
            _joined(F.col("digest"), F.col("after")).alias("digest"))
    return levels


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _proven(levels: list[DataFrame]) -> DataFrame:
    """The lowest of ``levels`` with ``steps``: the neighbours before and after, from each node up to its tree's top."""
    own, above = F.array(F.struct("before", "after")), None
    for level in reversed(levels):
        found = level.where("n = 1").withColumn("steps", F.slice(own, 1, 0))
        if above is not None:
            joined = level.where("n > 1").join(above, "parent").withColumn("steps", F.concat(own, "rest"))
            found = found.unionByName(joined.drop("rest"))
        above = found.select(F.col("first").alias("parent"), F.col("steps").alias("rest"))
    return found


def build(docs: DataFrame, copy_text: Column | None = None) -> Manifest:
    """The tree over ``docs`` (doc_id, source, lang, n_chars, text).

    ``copy_text`` is the text of a copy to be checked against the tree, by default
    the document's own.  Null sources come first; rows with equal ids are ordered
    by digest, and equal rows are leaves of their own.  Other columns are ignored.
    """
    own = leaf_digest()
    copy = own if copy_text is None else F.when(copy_text.eqNullSafe(F.col("text")), own).otherwise(leaf_digest(copy_text))
    # Texts are read once; from here on only digests move.
    digests = stored(docs.select("doc_id", "source", F.unhex(own).alias("digest"), F.unhex(copy).alias("copy")),
                     "merkle-digests")
    folder = new_work_dir(docs.sparkSession, "merkle-nodes")
    leaves = (_numbered(digests, ["source"], ["doc_id", "digest", "copy"]).drop("source")
              .withColumnsRenamed({"leaf": "first", "opened": "tree"}))
    sources = _grow(leaves, f"{folder}/sources")
    tops = reduce(DataFrame.unionByName, [level.where("n = 1").select("tree", "digest") for level in sources])
    subroots = _grow(_numbered(tops, [], ["tree"]).select(
        F.lit(0).alias("tree"), "n", "place", F.col("tree").alias("first"), "digest"), f"{folder}/root")
    root = subroots[-1].first()
    return Manifest(sources, subroots, root and root.digest.hex())


def verify(manifest: Manifest) -> DataFrame:
    """Recompute the root from every leaf's copy and proof.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) per
    leaf: its digest, the digests of its source and of the table, the digest of its
    proof, the root recomputed from the copy and whether that equals the root.  An
    empty table gives no rows.
    """
    # Written rows have a known size: few sources are sent to the leaves, which then stay in place.
    subroots = stored(_proven(manifest.subroots).select(
        F.col("first").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("upper")), "merkle-subroots")
    steps = F.concat("steps", "upper")
    proof = F.aggregate(steps, F.lit(b""), lambda seen, s: F.concat(seen, s["before"], s["after"]))
    folded = F.aggregate(steps, F.col("copy"), lambda digest, s: _joined(s["before"], digest, s["after"]))
    return (_proven(manifest.sources).join(subroots, "tree")
            .select("doc_id", _text(F.col("digest")).alias("leaf"), _text(F.col("subroot")).alias("subroot"),
                    F.lit(manifest.root).alias("root"), F.sha2(_text(proof), 256).alias("proof_sha256"),
                    _text(folded).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
