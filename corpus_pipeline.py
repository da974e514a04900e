"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps with their columns unchanged; the last returns what the token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeflow.llm import quality
from aeflow.llm.decontamination import without_benchmark
from aeflow.llm.mixing import mixed_documents
from aeflow.llm.near_duplicates import without_duplicates
from aeflow.llm.queries import GOOD_FROM, word_tokenizer
from aeflow.llm.shared import stored, table, unused_name
from aeflow.llm.token_files import read_token_files, write_token_files
from aeflow.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    # A document column named like the score goes by another name meanwhile.
    named = docs.withColumnRenamed("quality_score", unused_name(docs, "quality_score"))
    scored = quality.score(named, quality.train(docs, labels))
    return scored.where(F.col("quality_score") >= GOOD_FROM).drop("quality_score").toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return without_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write packed token files and list their documents."""
    folder = new_work_dir(spark, "corpus-tokens")
    return read_token_files(write_token_files(docs, word_tokenizer(), folder), folder)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
