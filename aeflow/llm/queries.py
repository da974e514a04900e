"""One function of ``(spark, tables_dir)`` per operator, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.llm import (embedding_links, hard_negatives, language_model, main_text, merkle_manifest, packing,
                        personal_data, quality, toxicity)
from aeflow.llm.decontamination import benchmark_passages
from aeflow.llm.mixing import planned_copies
from aeflow.llm.near_duplicates import duplicate_classes
from aeflow.llm.shared import in_fold, table
from aeflow.llm.token_files import read_token_files, write_token_files
from aeflow.session import new_work_dir

TOXIC_FROM = 0.3
GOOD_FROM = 0.3
"""Texts that score this much count as toxic, or as good."""


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _marks(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return table(spark, tables_dir, "labels").select("doc_id", F.col(column).alias("label"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = toxicity.train(docs, _marks(spark, tables_dir, "toxic").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = quality.train(docs, _marks(spark, tables_dir, "quality").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document names an e-mail address, IP address, card or phone number."""
    found = personal_data.find_identifiers(table(spark, tables_dir, "documents"))
    spans = F.col("identifiers")
    counts = [F.size(F.array_remove(F.transform(spans, lambda s: s["kind"] == F.lit(kind)), False))
              .cast("long").alias(f"n_{kind}") for kind in personal_data.FINDERS]
    plain = F.filter(spans, lambda s: s["plain"])
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, and how many words that gives."""
    return planned_copies(table(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def pack_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded into packed token files, and what those files hold."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = new_work_dir(spark, "packed-tokens")
    return read_token_files(write_token_files(docs, word_tokenizer(), folder), folder)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the length of the match."""
    return benchmark_passages(table(spark, tables_dir, "documents"),
                              table(spark, tables_dir, "benchmark")).drop("doc_key")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and whether the document is kept."""
    return duplicate_classes(table(spark, tables_dir, "documents")).drop("row_key")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label linked by cosine similarity, with their connected components."""
    return embedding_links.link_embeddings(table(spark, tables_dir, "embeddings"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out from training."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 1)
    model = language_model.train(docs.where(~held_out), new_work_dir(spark, "language-model"))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    found = main_text.extract(table(spark, tables_dir, "pages"), main_text.train())
    return found.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and packed into sequences of 2048 tokens, with as few sequences as can be found."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack(packing.encode(docs, word_tokenizer())).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh label is moved on by one, as a label error."""
    vectors = table(spark, tables_dir, "embeddings")
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", mislabelled), F.col("vec_id") % 100 == 0)


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof of every document, checked against a copy that lost the line feeds of every other text."""
    docs = table(spark, tables_dir, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle_manifest.verify(merkle_manifest.build(docs, copy))
