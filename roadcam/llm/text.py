"""Whole texts as numpy arrays: words, their hashes and the batches they come in.

Tasks receive texts as Arrow batches. The string column of a batch is one
buffer of UTF-8 bytes with offsets, so words of thousands of documents are
found and hashed with a few array operations and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.session import checkpoint_root, scratch_path

#: Words are runs of anything but a blank and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text worked on at a time; a longer document is worked on alone.
PIECE_BYTES = 2 << 20


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_sample(key: Column, modulus: int, remainder: int) -> Column:
    """True where crc32 of the key as text leaves this remainder; a null key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus == remainder


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A column of texts in pieces of bounded size: (first row, bytes, offsets).

    offsets has one entry more than the piece has rows; nulls are empty texts.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(first + 1, last), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, byte after the last, row) of each word; words end where their document does."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~blank[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below 2**bits."""
    up = np.full(1 << bits, BASE, np.uint64)
    down = np.full(1 << bits, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; span_hash turns two of its values into the hash of the bytes between them."""
    up, _ = _powers(max(21, int(len(data)).bit_length()))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each data[start:end], the same wherever the bytes stand."""
    _, down = _powers(max(21, int(len(prefix) - 1).bit_length()))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return small_batches(spark).read.parquet(f"{folder}/documents.parquet")


def small_batches(spark: SparkSession, rows: int = 1000) -> SparkSession:
    """Hand whole texts to Python a thousand at a time, unless the session asks for fewer.

    Spark's default of 10,000 rows suits numbers; with long texts one batch
    would take gigabytes.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))
    return spark


def cut(df: DataFrame) -> DataFrame:
    """Compute once and keep in the shared checkpoint folder, where a lost executor takes nothing with it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same as `cut` as compressed Parquet, for rows that are many or long."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """(row, doc): the documents, all their columns in ``doc``, each with a key that no other row has.

    The key is the doc_id if every row has one of its own. Otherwise rows are
    numbered in the order of their doc_id and stored with their numbers in the shared checkpoint folder: made
    anew by each reader, the numbers could differ. Rows that share an id may fill several tasks.
    """
    doc = F.struct("*").alias("doc")
    if docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 OR doc_id IS NULL").isEmpty():
        return docs.select(F.col("doc_id").alias("row"), doc)
    path = scratch_path(docs.sparkSession, "numbered")
    order = ["doc.doc_id", "nth"]
    rows = docs.select(F.monotonically_increasing_id().alias("nth"), doc).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.select(F.monotonically_increasing_id().alias("row"), "doc").write.parquet(path)
    return docs.sparkSession.read.parquet(path)
