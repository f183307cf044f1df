"""Document fingerprints by context-triggered piecewise hashing.

A hash rolls over the last seven bytes of the text. Where its low bits are all
set, a piece of the text ends; each piece adds one letter to the signature. An
insertion moves the pieces behind it but not their letters, so texts with parts
in common have parts of their signatures in common. The number of bits follows
from the length of the text, for a signature of some 32 to 64 letters; a second
one with pieces twice as long makes texts of other lengths comparable.

A fingerprint reads ``block size:signature:signature at twice the block size``.
The likeness of two is the edit distance of the signatures at a block size they
share, as a share of the longer one and taken from 1; without such a block size
it is 0. Equal texts have equal fingerprints and likeness 1. Null texts are
empty, and an empty text has empty signatures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadcam.llm.text import BYTE_VALUES, cut, documents_of, prefix_hash, span_hash

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CONTEXT = 7
PIECES = 64
ROLL = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: bytes) -> str:
    """Fingerprint of a UTF-8 text."""
    data = np.frombuffer(text, np.uint8)
    size = 1
    while size * PIECES < len(data):
        size *= 2
    values = ROLL[data]
    roll = values.copy()
    for back in range(1, min(CONTEXT, len(data))):
        roll[back:] += values[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    roll ^= roll >> np.uint32(15)
    prefix = prefix_hash(data)
    return ":".join([str(size), *(_signature(prefix, roll, s) for s in (size, 2 * size))])


def _signature(prefix: np.ndarray, roll: np.ndarray, size: int) -> str:
    ends = np.flatnonzero((roll & np.uint32(size - 1)) == size - 1) + 1
    if len(roll) and (not len(ends) or ends[-1] < len(roll)):
        ends = np.append(ends, len(roll))
    pieces = span_hash(prefix, np.concatenate((np.zeros(1, np.int64), ends[:-1])), ends) if len(ends) else np.zeros(0, np.uint64)
    return LETTERS[(pieces & np.uint64(63)).astype(np.int64)].tobytes().decode()


def edit_distance(a: str, b: str) -> int:
    """Insertions, removals and changes that turn a into b.

    A row of the table is two numbers whose bits say where it rises and falls,
    so a letter of b costs a few operations whatever the length of a.
    """
    if not a or not b:
        return max(len(a), len(b))
    full, top, at = (1 << len(a)) - 1, 1 << (len(a) - 1), {}
    for i, letter in enumerate(a):
        at[letter] = at.get(letter, 0) | 1 << i
    up, down, distance = full, 0, len(a)
    for letter in b:
        same = at.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & top) - bool(fall & top)
        rise = (rise << 1 | 1) & full
        up, down = (fall << 1 | ~(diagonal | rise)) & full, rise & diagonal
    return distance


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1."""
    (size_a, one_a, two_a), (size_b, one_b, two_b) = a.split(":"), b.split(":")
    pairs = {1: (one_a, one_b), 2: (two_a, one_b), 0.5: (one_a, two_b)}
    if a == b:
        return 1.0
    if (ratio := int(size_b) / int(size_a)) not in pairs:
        return 0.0
    x, y = pairs[ratio]
    return 1 - edit_distance(x, y) / max(len(x), len(y), 1)


FOUND = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _row(doc_id: int | None, text: str, print_: str, after: str, print_after: str) -> tuple:
    """The result for one document, given the document after it."""
    half = len(text) // 2
    edited = (text[: len(text) - half] + after[:half]).encode()
    changed = fingerprint(edited)
    return doc_id, len(text), hashlib.sha256(edited).hexdigest(), print_, changed, likeness(print_, changed), likeness(print_, print_after)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each document (doc_id, text) with an edited copy, and with the document after it in descending doc_id.

    The edited copy has the last half of its code points replaced by as many
    from the start of the next document; the last one is followed by the first.
    Documents with equal ids follow each other by the hash of their text.

    Texts move once, packed, into ranges of ids. Only the document at the end
    of a range needs the one at the start of the next range: these few are
    passed on, paired by their order and compared afterwards.
    """
    names = [c.split()[0] for c in FOUND.split(", ")]

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([pack(t.as_buffer()) if t.is_valid else pack(b"") for t in texts], pa.binary())

    def batch(rows: list[tuple], edges: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*[(*r, None, None) for r in rows], *[(e[0], *[None] * 6, *e[1:]) for e in edges], strict=True)) or [[]] * 9
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int32(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*names, "edge", "packed"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, before = zstandard.ZstdDecompressor().decompress, None
        for part in batches:
            rows, edges = [], []
            for doc_id, held in zip(part["doc_id"].to_pylist(), part["packed"].to_pylist(), strict=True):
                text = unpack(held)
                now = (doc_id, text.decode(), fingerprint(text))
                if before:
                    rows.append(_row(*before[0], *now[1:]))
                else:
                    edges.append((doc_id, 0, held))
                before = now, held
            yield batch(rows, edges)
        if before:
            yield batch([], [(before[0][0], 1, before[1])])

    def join_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for part in batches:
            rows = []
            for doc_id, a, b in zip(*(part[c].to_pylist() for c in ("doc_id", "packed", "after")), strict=True):
                a, b = unpack(a), unpack(b)
                rows.append(_row(doc_id, a.decode(), fingerprint(a), b.decode(), fingerprint(b)))
            yield batch(rows, []).select(names)

    ranged = (
        docs.select("doc_id", F.xxhash64("text").alias("tie"), packed("text").alias("packed"))
        .repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), "tie")
    )
    found = cut(ranged.mapInArrow(compare, f"{FOUND}, edge int, packed binary"))
    edges = found.where("edge IS NOT NULL").select("doc_id", "edge", "packed")
    places = edges.select("doc_id", "edge", F.row_number().over(W.orderBy(F.desc("doc_id"), "edge")).alias("place"), F.count("*").over(W.partitionBy()).alias("all"))
    ends = places.where("edge = 1").select("doc_id", (F.col("place") % F.col("all") + 1).alias("next"))
    starts = places.where("edge = 0").select(F.col("doc_id").alias("next_id"), F.col("place").alias("next"))
    last = edges.where("edge = 1").select(F.col("doc_id").alias("id"), "packed")
    first = edges.where("edge = 0").select(F.col("doc_id").alias("start_id"), F.col("packed").alias("after"))
    pairs = (
        ends.join(starts, "next").join(last, F.col("doc_id").eqNullSafe(F.col("id")))
        .join(first, F.col("next_id").eqNullSafe(F.col("start_id"))).select("doc_id", "packed", "after")
    )
    return found.where("edge IS NULL").select(names).union(pairs.mapInArrow(join_edges, FOUND))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and measure how alike an edited copy and the next document are."""
    return edited_fingerprints(documents_of(spark, folder))
