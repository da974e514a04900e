"""Mix sources to target weights by systematic sampling.

Every document of a source is wanted the same number of times: its source's
target divided by its source's size.  The documents stand in a row, their
wanted copies are summed up along it from one random offset, and a document is
taken once for each whole number that its stretch of the sum crosses.  Each is
thus taken the wanted number of times, rounded down or up, and the copies taken
over any stretch of the row are right to within one.  Documents of similar
length stand together, so the words taken come close to the target as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeflow.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
"""A source's target never exceeds this many times its size."""
ROWS_PER_STRETCH = 20_000
"""Documents are numbered in stretches of about this many at most."""
BANDS_PER_DOUBLING = 8
OFFSET_STEPS = 1024
"""An offset is one of this many fractions, all exact in binary."""


def n_words(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The words each source should give, from one row (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight.  A source stops at ``MAX_COPIES`` times its size,
    and what it leaves is shared again among the rest until none is above.

    This amounts to one common level of words per weight.  Sources are sorted
    by the level at which each stops; were all before it stopped and all from
    it on open, each source implies a level for the open ones, and the first
    source that does not stop below its own implied level sets the level.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_stop = everything.orderBy("stop_level", F.col("source").asc_nulls_last())
    stopped = F.sum("cap").over(by_stop.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    turn = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
            .withColumn("cap", F.col("source_size") * float(MAX_COPIES))
            .withColumn("stop_level", F.col("cap") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("open_level", (F.col("total") - F.coalesce(stopped, F.lit(0.0))) / open_weight)
            # From the first source that stays open the implied levels only fall.
            .withColumn("level", F.max(F.when(F.col("stop_level") >= F.col("open_level"),
                                              F.col("open_level"))).over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def in_stretches(sized: DataFrame, bands: DataFrame, rows_per_stretch: int, seed: int = 0) -> DataFrame:
    """``sized`` with a number ``stretch`` that cuts each (key, band) into parts of about as many rows.

    ``bands`` has the number of rows ``n`` of each (key, band).
    """
    cuts = bands.select("key", "band", F.ceil(F.col("n") / rows_per_stretch).alias("cuts"))
    return (sized.join(cuts, ["key", "band"])
            .withColumn("stretch", F.pmod(F.xxhash64("doc_id", "tie", F.lit(seed)), "cuts")).drop("cuts"))


def planned_copies(docs: DataFrame, keep: list[str] | None = None, seed: int = 0,
                   weights: tuple[int, ...] = (1, 2, 3), rows_per_stretch: int = ROWS_PER_STRETCH) -> DataFrame:
    """One row (doc, size, source_size, target, copies) per row of ``docs``.

    ``docs`` must include doc_id, text and source.  ``doc`` is a struct of the
    columns in ``keep``, all by default, so their names never clash with the
    others.  ``copies`` is how often the mix takes the document.  Null and
    empty texts have size 0 and are sampled like the rest; a source without
    words is not taken; equal rows are sampled as separate documents; an empty
    table gives an empty one.  The result depends on the rows and the seed alone.

    The running numbers along a source come in two steps: rows are numbered
    within stretches, and the stretches' lengths are added up per source, so no
    task orders all documents of one source.  Each band of similar lengths is cut
    into as many stretches as its rows need.
    """
    # A null source must meet itself in joins, so sources are compared as keys.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    size = F.col("size")
    sized = docs.select(F.struct(*(keep or docs.columns)).alias("doc"), "source", key.alias("key"),
                        n_words(F.col("text")).alias("size"), "doc_id", F.xxhash64("text").alias("tie")).withColumn(
        "band", F.floor(F.log2(size + 1) * BANDS_PER_DOUBLING).cast("int"))
    bands = stored(sized.groupBy("source", "key", "band").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "bands")
    targets = source_targets(bands.groupBy("source").agg(F.sum("size").alias("source_size")), weights)

    stretch = ["key", "band", "stretch"]
    within = Window.partitionBy(*stretch).orderBy("size", "doc_id", "tie")
    along = Window.partitionBy("key").orderBy("band", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    placed = in_stretches(sized.drop("source"), bands, rows_per_stretch, seed)
    starts = stored(placed.groupBy(*stretch).agg(F.count("*").alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0))).drop("n")
                    .join(targets.withColumn("key", key).drop("source"), "key"), "stretches")

    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(OFFSET_STEPS)) + 0.5) / OFFSET_STEPS
    place = F.col("before") + F.col("row")
    copies = F.floor(offset + wanted * place) - F.floor(offset + wanted * (place - 1))
    return (placed.withColumn("row", F.row_number().over(within)).join(starts, stretch)
            .select("doc", "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    return (planned_copies(docs, seed=seed, weights=weights).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("doc.*"))
