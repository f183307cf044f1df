"""From raw documents to token ids: the steps that prepare a training corpus.

Toxic documents go, repeated lines go, one document of each near-duplicate
group stays, sources are mixed to their target weights in training order, and
what is left is encoded.

Every step takes (spark, docs, data_dir) and returns a DataFrame. ``run``
writes each result as Parquet below ``spark.checkpoint.dir`` and reads it again
for the next step, so a lost executor never costs more than the step at hand.
All steps but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.llm import bpe, lines, mixing, simhash, toxicity
from roadcam.llm.text import small_batches
from roadcam.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learnt from the labels table."""
    return toxicity.without_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; n_chars follows the text."""
    cleaned = lines.without_repeated_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))}
    return cleaned.select(*[changed.get(c, F.col(f"doc.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with similar fingerprints."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixing.in_training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and the token ids as little-endian 32-bit numbers, one row per document of the mixture."""
    coded = docs.select("doc_id", "source", bpe.coded("text", bpe.read_definition()).alias("coded"))
    return coded.select("doc_id", "source", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids", "coded.decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the documents table of a data folder."""
    docs = small_batches(spark).read.parquet(f"{data_dir}/documents.parquet")
    for name, step in STAGES:
        path = scratch_path(spark, "corpus", name)
        step(small_batches(spark), docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
