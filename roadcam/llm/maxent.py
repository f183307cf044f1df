"""Log-probabilities of texts from a hashed maximum-entropy language model.

The chance of a word is the chance of its class, given the two words before
it, times the chance of the word within its class. The 64 classes are the end
of a text, the most frequent words by themselves, and all others by their last
two bytes. A softmax over the classes adds the weights of three features, each
hashed to a row of one table: the word before, the word before that (a skip
feature), and both as a pair. Within a class words follow their counts plus
one; every class of many words keeps one count for words never seen.

Tasks learn from their own documents in small steps, and after each round the
table becomes the mean of theirs, weighted row by row by the tokens each task
saw. Every training document is used in exactly one round.

Counts cover every training document. The most frequent words, a fixed number,
go to every task; the others of each document meet their counts in a join.

Null texts are empty: one token, the end. Without training documents every
count is 0. Repeated rows are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.llm.text import LOWER, cut, documents_of, in_sample, mix, prefix_hash, small_batches, span_hash, text_pieces, words

CLASSES = 64
#: Classes of one word: class 0 is the end of a text, the next ones the most frequent words.
SINGLES = 24
ROWS = 1 << 14
#: Words whose counts go to every task; the end of a text is always one of them.
FREQUENT = 1 << 17
ROUNDS = 2
STEP_TOKENS = 8192
RATE = 0.5
#: Rows of the weight table that travel together.
BLOCK = 256
END = np.uint64(0)


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the training text: hashes of frequent words in ascending order, their counts, and the classes."""

    known: np.ndarray
    count: np.ndarray
    single: np.ndarray  # class of a frequent word of its own, else 0
    in_class: np.ndarray  # log10 of each class's counts
    tokens: int
    different: int


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending, row) of each token, every text followed by its end; ending is the class by the last two bytes."""
    data = LOWER[data]
    starts, ends, row = words(data, offsets)
    word = span_hash(prefix_hash(data), starts, ends) | np.uint64(1)
    last = data[ends - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(ends - 2, starts)]
    ending = SINGLES + (mix(last) % np.uint64(CLASSES - SINGLES)).astype(np.int64)
    place = np.arange(len(row)) + row
    n = len(offsets) - 1
    size = len(row) + n
    out = np.zeros(size, np.uint64), np.zeros(size, np.int64), np.repeat(np.arange(n), np.bincount(row, minlength=n) + 1)
    out[0][place], out[1][place] = word, ending
    return out


def contexts(word: np.ndarray, row: np.ndarray) -> np.ndarray:
    """(tokens, 3) rows of the weight table for each token."""
    one, two = np.zeros_like(word), np.zeros_like(word)
    one[1:], two[2:] = np.where(row[1:] == row[:-1], word[:-1], END), np.where(row[2:] == row[:-2], word[:-2], END)
    found = mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(one * np.uint64(3) + mix(two))
    return np.stack([(f % np.uint64(ROWS)).astype(np.int32) for f in found], axis=1)


def classes(word: np.ndarray, ending: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """(class, place among the frequent words or -1) of each token."""
    at = np.minimum(np.searchsorted(vocabulary.known, word), len(vocabulary.known) - 1)
    at = np.where(vocabulary.known[at] == word, at, -1)
    single = np.where(at >= 0, vocabulary.single[at], 0)
    return np.where(word == END, 0, np.where(single > 0, single, ending)), at


def chances(table: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Softmax over the classes for each token, and its logarithm's normaliser folded in."""
    total = table[context[:, 0]] + table[context[:, 1]] + table[context[:, 2]] + table[-1]
    total -= total.max(axis=1, keepdims=True)
    np.exp(total, out=total)
    total /= total.sum(axis=1, keepdims=True)
    return total


def learn(table: np.ndarray, seen: np.ndarray, context: np.ndarray, target: np.ndarray) -> None:
    """One gradient step on these tokens; rows slow down with the tokens they have seen."""
    error = chances(table, context)
    error[np.arange(len(target)), target] -= 1
    for column in context.T:
        order = np.argsort(column)
        ends = np.flatnonzero(np.diff(column[order], append=-1))
        rows = column[order[ends]]
        seen[rows] += np.diff(ends, prepend=-1)
        sums = np.cumsum(error[order], axis=0)[ends]
        sums[1:] -= sums[:-1].copy()
        table[rows] -= RATE * sums / np.sqrt(seen[rows])[:, None]


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, count) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, data, offsets in text_pieces(b["text"]):
                word, ending, _ = tokens_of(data, offsets)
                order = np.argsort(word)
                first = np.flatnonzero(np.diff(word[order], prepend=np.uint64(2)) != 0) if len(word) else order
                yield pa.record_batch({
                    "word": pa.array(word[order][first].view(np.int64)), "ending": pa.array(ending[order][first]),
                    "count": pa.array(np.diff(np.append(first, len(order)))),
                })

    return docs.select("text").mapInArrow(count, "word long, ending long, count long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.col("word") != 0, F.desc("count"), "word").limit(FREQUENT).toArrow()
    word, count = np.asarray(top["word"]).view(np.uint64), np.asarray(top["count"])
    single = np.zeros(len(word), np.int64)
    own = np.flatnonzero(word != END)[: SINGLES - 1]
    single[own] = np.arange(1, len(own) + 1)
    size = np.ones(CLASSES)
    tokens = different = 0
    for r in counts.groupBy("ending").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect():
        size[r["ending"]] += r["tokens"] + (r["words"] if r["ending"] else 0)
        tokens, different = tokens + r["tokens"], different + r["words"]
    ending = np.asarray(top["ending"])
    for i in own:
        size[single[i]] = count[i] + 1
        size[ending[i]] -= count[i] + 1
    order = np.argsort(word)
    if not len(word):
        return Vocabulary(np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64), np.log10(size), 0, 0)
    return Vocabulary(word[order], count[order], single[order], np.log10(size), tokens, different)


def train(docs: DataFrame, known: Vocabulary) -> np.ndarray:
    """The weight table: a row of class weights for each hashed feature, and the classes' own weights last."""
    table = np.zeros((ROWS + 1, CLASSES), np.float32)
    table[-1] = known.in_class * np.log(10)

    def lessons(start: np.ndarray):
        def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = start.copy(), np.ones(ROWS + 1, np.float32)
            for b in batches:
                for _, data, offsets in text_pieces(b["text"]):
                    word, ending, row = tokens_of(data, offsets)
                    context, (target, _) = contexts(word, row), classes(word, ending, known)
                    for k in range(0, len(word), STEP_TOKENS):
                        learn(own, seen, context[k : k + STEP_TOKENS], target[k : k + STEP_TOKENS])
            seen -= 1
            moved = (own - start) * seen[:, None]
            for k in range(0, ROWS, BLOCK):
                if seen[k : k + BLOCK].any():
                    yield pa.record_batch({"block": [k], "seen": [seen[k : k + BLOCK].tobytes()], "moved": [moved[k : k + BLOCK].tobytes()]})

        return teach

    def add(group: pa.Table) -> pa.Table:
        seen = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in group["seen"])
        moved = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in group["moved"]).reshape(BLOCK, CLASSES)
        mean = (moved / np.maximum(seen, 1)[:, None]).astype(np.float32)
        return pa.table({"block": group["block"].slice(0, 1), "moved": [mean.tobytes()]})

    for i in range(ROUNDS):
        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == i).select("text")
        learnt = part.mapInArrow(lessons(table), "block long, seen binary, moved binary").groupBy("block").applyInArrow(add, "block long, moved binary").collect()
        table = table.copy()
        for r in learnt:
            table[r["block"] : r["block"] + BLOCK] += np.frombuffer(r["moved"], np.float32).reshape(BLOCK, CLASSES)
    return table


def log_probabilities(docs: DataFrame, training: Column) -> DataFrame:
    """``doc`` (all columns but the text) with n_tokens, n_known, train_tokens, base_score and score, in log10.

    training says which documents the model learns from. base_score is that of
    a model of single words with one added to each count.
    """
    small_batches(docs.sparkSession)
    taught = docs.where(training)
    counts = cut(count_words(taught))
    known = vocabulary(counts)
    table = train(taught, known)

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,counted:double,classes:double,rare:array<bigint>>")
    def measure(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in text_pieces(texts):
            word, ending, row = tokens_of(data, offsets)
            context, (target, at) = contexts(word, row), classes(word, ending, known)
            chance = np.concatenate([
                np.take_along_axis(chances(table, context[k : k + STEP_TOKENS]), target[k : k + STEP_TOKENS, None], 1)[:, 0] for k in range(0, len(word), STEP_TOKENS)
            ])
            n, seen = len(offsets) - 1, np.where(at >= 0, known.count[at], 0)
            rare = (at < 0) & (word != END)
            cuts = np.concatenate(([0], np.cumsum(np.bincount(row[rare], minlength=n))))
            found.append(pa.StructArray.from_arrays([
                pa.array(np.bincount(row, minlength=n)), pa.array(np.bincount(row[seen > 0], minlength=n)),
                pa.array(np.bincount(row, np.log10(seen + 1.0), n)),
                pa.array(np.bincount(row, np.log10(np.maximum(chance.astype(np.float64), 1e-30)) - known.in_class[target], n)),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(word[rare].view(np.int64))),
            ], ["n_tokens", "n_known", "counted", "classes", "rare"]))
        return pa.concat_arrays(found)

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    measured = cut(docs.select(F.monotonically_increasing_id().alias("row"), rest.alias("doc"), F.coalesce("text", F.lit("")).alias("text")).select("row", "doc", measure("text").alias("m")))
    rare = (
        measured.select("row", F.explode("m.rare").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("count") + 1)).alias("counted"))
    )
    all_counted = F.col("m.counted") + F.coalesce(rare["counted"], F.lit(0.0))
    return measured.join(rare, "row", "left").select(
        "doc", "m.n_tokens", (F.col("m.n_known") + F.coalesce("found", F.lit(0))).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (all_counted - F.col("m.n_tokens") * float(np.log10(known.tokens + known.different + 1))).alias("base_score"),
        (all_counted + F.col("m.classes")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a seventh of the ids is held out from learning, to measure the model."""
    held_out = in_sample(F.col("doc_id"), 7, 2)
    found = log_probabilities(documents_of(spark, folder).select("doc_id", "text"), ~held_out)
    return found.select("doc.doc_id", in_sample(F.col("doc.doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
