"""Remove long passages that occur more than once anywhere in the corpus.

Every string of LENGTH bytes that also starts somewhere else is removed where
it stands, overlaps included. The corpus is too large for one suffix index, so
it is cut into shards that no repeated string can cross.

Each string of LENGTH bytes has an anchor: of the short strings of GRAM bytes in
it, the one with the lowest hash. Equal strings have equal anchors, so they meet
in the shard of that anchor. Neighbouring strings with the same anchor form one
context of 200 to 368 bytes. Contexts whose anchor occurs once are unique and end here;
those that occur twice as a whole are repeated from end to end.

For the rest a shard builds a run-length index: the Burrows-Wheeler transform of
its contexts, kept as runs. Only where a run begins or ends is the match with
the neighbour in suffix order measured. Streaming through the text, every other
position has the match of the position before it, less one byte. Where the
longest match reaches LENGTH, the string is repeated.

An anchor with very many different contexts would make a shard of its own size;
its strings are hashed one by one and counted by Spark instead.

Null texts are empty. Repeated documents of at least LENGTH bytes lose all their
bytes, shorter ones nothing. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.llm.text import cut, documents_of, prefix_hash, small_batches, span_hash, text_pieces

LENGTH = 200
GRAM = 32
#: Contexts in a shard, and the most that one anchor may add to it.
SHARD = 2000
#: Letters of nine bits that fit a sorting key.
PACKED = 7


def packed(text: str) -> Column:
    """A column of texts, each compressed by itself, so that shuffles of whole texts stay small; null is an empty text."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(t.as_buffer() if t.is_valid else b"") for t in texts], pa.binary())

    return pack(text)


def contexts(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, size, anchor hash, hash) of each context of one document, in order."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    prefix = prefix_hash(data)
    at = np.arange(len(data) - gram + 1)
    grams = span_hash(prefix, at, at + gram)
    low = (grams & ~np.uint64(0xFFFFFF)) | (at.astype(np.uint64) & np.uint64(0xFFFFFF))
    width, have = length - gram + 1, 1
    while 2 * have <= width:
        low, have = np.minimum(low[:-have], low[have:]), 2 * have
    if have < width:
        low = np.minimum(low[: len(low) - (width - have)], low[width - have :])
    first = np.flatnonzero(np.diff(low, prepend=~low[:1]) != 0)
    size = np.diff(np.append(first, len(low))) + length - 1
    place = (low[first] - first.astype(np.uint64)) & np.uint64(0xFFFFFF)
    anchor = grams[first + place.astype(np.int64)]
    return first, size, anchor.view(np.int64), span_hash(prefix, first, first + size).view(np.int64)


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text the starts of its strings of this length that start elsewhere too, in any of the texts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1)
    letters = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    letters[ends - 1] = 0
    n = len(letters)
    here, last = np.arange(n), np.repeat(ends - 1, sizes + 1)
    # Ranks of all strings of PACKED, twice, four times ... as many letters, up to the longest text.
    # What follows the end of a text does not count: texts that end alike are equal from there on.
    key = np.zeros(n, np.int64)
    padded = np.append(letters, np.zeros(PACKED, np.int64))
    for i in range(PACKED):
        key = key << 9 | np.where(here + i <= last, padded[i : i + n], 0)
    ranks, spans = [], []
    span = PACKED
    while True:
        order = np.argsort(key)
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0) + 1
        rank[n] = 0
        ranks.append(rank)
        spans.append(span)
        if span > sizes.max() or rank[order[-1]] == n:
            break
        key = rank[:n] * (n + 1) + rank[np.where(here + span <= last, here + span, n)]
        span *= 2
    # Equal strings stand in the order of their text, as the transform requires.
    order = np.argsort(rank[:n] * n + here)

    # The transform: the letter before each suffix in order. Runs of one letter keep only their ends.
    # A text begins a run of its own, so that no match is carried over from the text before it.
    before = letters[order - 1]
    begins = ends - sizes - 1
    place = np.empty(n, np.int64)
    place[order] = here
    change = np.flatnonzero(np.diff(before)) + 1
    heads, tails = change, change - 1

    def match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        common = np.zeros(len(a), np.int64)
        for rank, span in zip(ranks[::-1], spans[::-1], strict=True):
            common += np.where(rank[np.minimum(a + common, n)] == rank[np.minimum(b + common, n)], span, 0)
        same = np.ones(len(a), bool)
        for _ in range(PACKED - 1):
            same &= padded[np.minimum(a + common, n)] == padded[np.minimum(b + common, n)]
            common += same
        return common

    longest = np.zeros(n, np.int64)
    for ends_of_runs, step, edge in ((heads, -1, 0), (tails, 1, n - 1)):
        at = np.union1d(ends_of_runs, place[begins])
        at = at[at != edge]
        value = np.full(n, -1, np.int64)
        value[order[edge]] = 0
        value[order[at]] = match(order[at], order[at + step])
        sampled = np.maximum.accumulate(np.where(value >= 0, here, 0))
        longest = np.maximum(longest, value[sampled] - (here - sampled))
    starts = np.flatnonzero(np.minimum(longest, last - here) >= length)
    cuts = np.searchsorted(starts, np.concatenate(([0], ends)))
    return [starts[a:b] - (e - s - 1) for a, b, e, s in zip(cuts, cuts[1:], ends, sizes, strict=False)]


def repeated_spans(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, shard: int = SHARD) -> DataFrame:
    """(text_id, spans): what is repeated in each text, as (start, size) in bytes; text_id is the text's xxhash64."""
    small_batches(docs.sparkSession)
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text").where(F.octet_length("text") >= length)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = np.asarray(b["text_id"])
            for first, data, offsets in text_pieces(b["text"]):
                found = [contexts(data[s:e], length, gram) for s, e in zip(offsets, offsets[1:], strict=False)]
                start, size, anchor, context = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.record_batch({
                    "text_id": pa.array(np.repeat(names[first : first + len(found)], [len(f[0]) for f in found])),
                    "start": pa.array(start, pa.int32()), "size": pa.array(size, pa.int32()), "anchor": pa.array(anchor), "context": pa.array(context),
                })

    every = texts.mapInArrow(anchors, "text_id long, start int, size int, anchor long, context long")
    # One copy of each different text; copies of a text are dropped before the shuffle as well as after it.
    different = texts.select("text_id", packed("text").alias("packed")).groupBy("text_id").agg(F.first("packed").alias("packed"))
    common = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    places = cut(every.join(common, "anchor"))
    some = places.groupBy("anchor", "context", "size").agg(F.count("*").alias("copies"), F.min(F.struct("text_id", "start")).alias("at"))
    whole = places.join(some.where("copies > 1").select("anchor", "context", "size"), ["anchor", "context", "size"]).select("text_id", "start", "size")
    rivals = some.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    open_ = some.join(rivals, "anchor").select("at.text_id", F.struct("at.start", "size", "anchor", "context", "copies", "rivals").alias("c"))
    wanted = open_.groupBy("text_id").agg(F.collect_list("c").alias("cs"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for b in batches:
            for text_id, text, found in zip(b["text_id"], b["packed"], b["cs"], strict=True):
                data, rows = unpack(text.as_buffer()), found.values
                start, size = (np.asarray(rows.field(k)) for k in ("start", "size"))
                columns = {k: rows.field(k) for k in ("start", "anchor", "copies", "rivals")}
                yield pa.record_batch({"text_id": pa.array([text_id.as_py()] * len(rows), pa.int64())} | columns | {"bytes": pa.array([data[s : s + z] for s, z in zip(start, size, strict=True)], pa.binary())})

    held = cut(different.join(wanted, "text_id").mapInArrow(read, "text_id long, start int, anchor long, copies long, rivals long, bytes binary"))
    shards = 1 + held.count() // shard

    def index(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        found = repeated_starts(group["bytes"].to_pylist(), length)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) * (np.asarray(group["copies"]) == 1)
        starts = np.concatenate([s[:n] for s, n in zip(found, sizes, strict=True)])
        row = np.repeat(np.arange(len(found)), sizes)
        # Neighbouring starts of one context become one span.
        first = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        return pa.table({
            "text_id": group["text_id"].take(pa.array(row[first])), "start": pa.array(starts[first] + np.asarray(group["start"])[row[first]], pa.int32()),
            "size": pa.array(starts[last] - starts[first] + length, pa.int32()),
        })

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text_id, start, copies, data in zip(*(b[c].to_pylist() for c in ("text_id", "start", "copies", "bytes")), strict=True):
                prefix, at = prefix_hash(np.frombuffer(data, np.uint8)), np.arange(len(data) - length + 1)
                yield pa.record_batch({"string": pa.array(span_hash(prefix, at, at + length).view(np.int64)), "text_id": pa.array(np.full(len(at), text_id)), "start": pa.array(at + start, pa.int32()), "copies": pa.array(np.full(len(at), copies))})

    indexed = held.where(F.col("rivals") <= shard).groupBy(F.pmod("anchor", F.lit(shards)).alias("shard")).applyInArrow(index, "text_id long, start int, size int")
    single = held.where(F.col("rivals") > shard).mapInArrow(strings, "string long, text_id long, start int, copies long")
    counted = single.join(single.groupBy("string").agg(F.sum("copies").alias("all")).where("all > 1"), "string").where("copies = 1").select("text_id", "start", F.lit(length).alias("size"))
    return whole.union(indexed).union(counted).groupBy("text_id").agg(F.collect_set(F.struct("start", "size")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH, shard: int = SHARD) -> DataFrame:
    """``doc`` (all columns but the text), n_bytes, removed (runs as start and end in bytes) and kept, the other bytes."""

    @F.arrow_udf("struct<n_bytes:bigint,removed:array<struct<start:bigint,end:bigint>>,kept:binary>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows, unpack = [], zstandard.ZstdDecompressor().decompress
        for text, found in zip(texts, spans, strict=True):
            data = unpack(text.as_buffer())
            if not found.is_valid:
                rows.append({"n_bytes": len(data), "removed": [], "kept": data})
                continue
            change = np.zeros(len(data) + 1, np.int64)
            start, size = (np.asarray(found.values.field(k)) for k in ("start", "size"))
            np.add.at(change, start, 1)
            np.add.at(change, start + size, -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            runs = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
            rows.append({"n_bytes": len(data), "removed": runs, "kept": np.frombuffer(data, np.uint8)[~gone].tobytes()})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(rest.alias("doc"), packed("text").alias("packed"), F.xxhash64("text").alias("text_id"))
    return rows.join(repeated_spans(docs, length, shard=shard), "text_id", "left").select("doc", keep("packed", "spans").alias("k")).select("doc", "k.*")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = without_repeats(documents_of(spark, folder).select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"])
    return found.select("doc.doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
