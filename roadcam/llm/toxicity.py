"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

A document's features are its words, pairs of neighbouring words and pairs
with one word between them, each hashed to one of 2**20 coordinates and
counted once however often it occurs. Follow-the-regularised-leader with an L1
penalty (FTRL-proximal) gives every coordinate its own learning rate and
leaves all but a few hundred weights at exactly zero, so the whole model is a
few kilobytes that every task can hold.

Null texts are empty; an empty text scores as the model's bias alone. Without
any labelled document the model knows nothing and every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.llm.text import LOWER, documents_of, in_sample, mix, prefix_hash, small_batches, span_hash, text_pieces, words

FEATURES = 1 << 20
#: Documents scored at least this high count as toxic.
THRESHOLD = 0.7
#: The classifier is fitted on this many labelled documents at most, drawn by a hash of their id.
MAX_LABELLED = 20_000
#: Bytes between words: everything in ASCII but letters and digits.
BETWEEN_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: (distance between the two words, odd multiplier that sets this kind of feature apart)
PAIRS = ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class Weights:
    """A fitted model: the coordinates whose weight is not zero, their weights and the bias."""

    index: np.ndarray
    weight: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, coordinate) of every word and word pair of these documents, repeats included."""
    data = LOWER[data]
    starts, ends, row = words(data, offsets, BETWEEN_WORDS)
    word = span_hash(prefix_hash(data), starts, ends)
    rows, found = [row], [word]
    for gap, salt in PAIRS:
        same = row[:-gap] == row[gap:]
        rows.append(row[:-gap][same])
        found.append(mix(word[:-gap] * np.uint64(salt) + word[gap:])[same])
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)


def fit_ftrl(examples: list[tuple[np.ndarray, int]], rate: float = 2.0, l1: float = 6.0, beta: float = 1.0, passes: int = 5) -> Weights:
    """FTRL-proximal over (coordinates, label) examples, in an order drawn anew for each pass."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    bias = bias_z = bias_n = 0.0
    order = np.random.default_rng(0)

    def solved(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) * rate / (beta + np.sqrt(n)))

    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at, label = examples[i]
            z_at, n_at = z[at], n[at]
            weight = solved(z_at, n_at)
            error = 1 / (1 + np.exp(-np.clip(weight.sum() + bias, -30, 30))) - label
            z[at] = z_at + error - (np.sqrt(n_at + error**2) - np.sqrt(n_at)) / rate * weight
            n[at] = n_at + error**2
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / rate * bias
            bias_n += error**2
            bias = -bias_z * rate / (beta + np.sqrt(bias_n))
    weight = solved(z, n)
    index = np.flatnonzero(weight)
    return Weights(index, weight[index], float(bias))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Weights:
    """Fit on (doc_id, text) joined with (doc_id, toxic).

    Labels are read once per document (the higher one, if they differ); null
    labels and labels of unknown documents are left out. At most max_labelled
    documents are used, those whose id hashes lowest, so the fit is one task
    of bounded size however large the corpus is.
    """
    spark = small_batches(docs.sparkSession)
    chosen = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_pieces(batch["text"]):
                row, at = features(data, offsets)
                key = np.sort(row * FEATURES + at)
                key = key[np.diff(key, prepend=-1) != 0]
                cuts = np.searchsorted(key, np.arange(len(offsets)) * FEATURES)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, len(offsets) - 1),
                    "toxic": batch["toxic"].slice(first, len(offsets) - 1),
                    "at": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(key % FEATURES, pa.int32())),
                })

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(at, label) for b in batches for at, label in zip(map(np.asarray, (x.values for x in b["at"])), b["toxic"].to_pylist())]
        if examples:
            found = fit_ftrl(examples)
            yield pa.record_batch({"at": pa.array([-1, *found.index], pa.int64()), "weight": pa.array([found.bias, *found.weight], pa.float64())})

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(featured, "doc_id long, toxic int, at array<int>")
        .repartition(1).sortWithinPartitions("doc_id", F.hash("at"))
        .mapInArrow(fitted, "at long, weight double")
        .collect()
    )
    weights = {r["at"]: r["weight"] for r in rows}
    bias = weights.pop(-1, 0.0)
    return Weights(np.array(list(weights), np.int64), np.array(list(weights.values()), np.float64), bias)


def score(text: str, model: Weights):
    """Column expression: probability from 0 to 1 that the text in this column is toxic."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        table = np.zeros(FEATURES)
        table[model.index] = model.weight
        out = np.empty(len(texts))
        for first, data, offsets in text_pieces(texts):
            row, at = features(data, offsets)
            known = table[at] != 0
            key = np.unique(row[known] * FEATURES + at[known])
            total = np.bincount(key // FEATURES, table[key % FEATURES], len(offsets) - 1) + model.bias
            out[first : first + len(offsets) - 1] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return pa.array(out)

    return toxicity(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels are learnt from two thirds of the ids, so the rest measures the model.

    Returns doc_id, held_out (its label was not used), score, predicted.
    """
    docs = documents_of(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where(~in_sample(F.col("doc_id"), 3, 1)))
    return docs.select("doc_id", in_sample(F.col("doc_id"), 3, 1).alias("held_out"), score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )


def without_toxic(docs: DataFrame, model: Weights, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with the columns they came with."""
    return docs.where(score("text", model) < threshold)
