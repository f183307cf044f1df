"""Mine hard negatives for embeddings: rows of another label that are nearly as close as a positive.

Vectors are scaled and rounded down to whole numbers; a score is their inner
product. An anchor's positives are the highest-scoring other rows of its
label. Its negatives for a positive are the highest-scoring rows of other
labels within a window of that positive's score.

Rows are sorted along a Hilbert curve, so neighbours on it are close in every
dimension, and written as Parquet in blocks. Each block has a zone map, the
least and greatest value in every dimension. From it interval arithmetic
bounds the scores that any anchor can have in the block. So an anchor reads only
blocks that can hold a better positive than those found in its own block, and
after that only blocks that can reach one of its windows. How many blocks that
spares depends on the data: where clusters are tight most are skipped, in
evenly spread directions hardly any.

Anchors meet blocks in groups of neighbours on the curve. Blocks, groups and zone
maps have fixed sizes, and copies of one vector fill blocks like any others. Ties go to the smaller id,
then to the place on the curve.

Rows with a null label, id or vector, an empty vector or a null or non-finite number
take no part, nor do those whose length differs from most. Rows that share an id
are rows of their own. Only the named columns are read, so others cannot clash.
Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadcam.llm.text import cut
from roadcam.llm.vectors import common_size, floored, usable
from roadcam.session import scratch_path

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Rows of a block, anchors of a group, and zone maps read together.
BLOCK, GROUP, ZONES = 1024, 512, 512
#: Bits of each dimension that place a row on the curve.
BITS = 4
#: Groups whose best rows a task keeps before it hands them on.
OPEN = 64
#: Packed columns of numbers that a search hands to its functions.
PARTS = ("id", "label", "place", "least", "positives")


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below 2**bits, as bytes that sort in that order."""
    x = cells.T.astype(np.uint16).copy()
    for level in range(bits - 1, 0, -1):
        bit, low = np.uint16(1 << level), np.uint16((1 << level) - 1)
        for i in range(len(x)):
            turned = (x[i] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & np.uint16(1 << level), np.uint16((1 << level) - 1), 0).astype(np.uint16)
    x ^= flip
    planes = [(x >> np.uint16(level)) & np.uint16(1) for level in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def packed(rows: DataFrame, per_row: int) -> DataFrame:
    """rows (key, id, x, ...) in order of key, up to per_row of them as one.

    Every column but the key becomes an array; low and high are the least and
    greatest value of x in each dimension.
    """
    names = [c for c in rows.columns if c != "key"]

    def one(table: pa.Table) -> pa.RecordBatch:
        lists = {n: pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), pa.concat_arrays(table[n].chunks)) for n in names}
        x = matrix(lists["x"], 0)
        return pa.record_batch(lists | {"low": [x.min(axis=0).tobytes()], "high": [x.max(axis=0).tobytes()]})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            held = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
            while len(held) >= per_row:
                yield one(held.slice(0, per_row))
                held = held.slice(per_row)
        if held is not None and len(held):
            yield one(held)

    schema = ", ".join(f"{n} array<{rows.schema[n].dataType.simpleString()}>" for n in names)
    return rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select(*names).mapInArrow(pack, f"{schema}, low binary, high binary")


def matrix(packs: pa.Array, i: int) -> np.ndarray:
    """The vectors of pack i, one per line."""
    rows = packs[i].values
    return np.frombuffer(b"".join(rows.to_pylist()), np.float64).reshape(len(rows), -1)


def numbers(packs: pa.Array, i: int) -> np.ndarray:
    return packs[i].values.to_numpy(zero_copy_only=False)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with anything inside each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, column) of the k highest allowed scores of each line, ties by smaller id."""
    score = np.where(allowed, score, -np.inf)
    k = min(k, score.shape[1])
    least = -np.partition(-score, k - 1, axis=1)[:, k - 1 : k]
    line, column = np.nonzero((score >= least) & (score > -np.inf))
    order = np.lexsort((column, ids[column], -score[line, column], line))
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[first], column[first]


def highest(found: list[tuple], k: int) -> tuple:
    """The k highest of found (anchor, slot, id, score, place) for each anchor and slot."""
    anchor, slot, ids, score, place = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((place, ids, -score, slot, anchor))
    key = np.stack([anchor, slot])[:, order]
    starts = np.flatnonzero((np.diff(key, axis=1, prepend=key[:, :1] - 1) != 0).any(axis=0))
    nth = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    order = order[nth < k]
    return tuple(c[order] for c in (anchor, slot, ids, score, place))


def search(groups: DataFrame, blocks: DataFrame, k: int, reach: Callable, allow: Callable) -> DataFrame:
    """(anchor, slot, id, score, place, nth): the k highest-scoring rows for each anchor and slot.

    reach(group, least, greatest) says which anchors may find something in blocks
    with these bounds on the score; allow(group, block, score) lists for each
    slot what is allowed there. group and block map column names to packed columns of one row.
    """
    groups = cut(groups.withColumn("group", F.monotonically_increasing_id()))
    pages = 1 + blocks.count() // ZONES
    zone = F.collect_list(F.struct("block", "low", "high")).alias("zones")
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(zone)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                maps = b["zones"][i].values
                low, high = (np.frombuffer(b"".join(maps.field(c).to_pylist()), np.float64).reshape(len(maps), -1) for c in ("low", "high"))
                needed = reach(part(b, i), *score_bounds(matrix(b["x"], i), low, high)).any(axis=0)
                yield pa.record_batch({"group": pa.array([b["group"][i].as_py()] * int(needed.sum()), pa.int64()), "block": maps.field("block").filter(pa.array(needed))})

    def part(b: pa.RecordBatch, i: int, prefix: str = "") -> dict[str, np.ndarray]:
        return {n: numbers(b[prefix + n], i) for n in PARTS if prefix + n in b.schema.names}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        for b in batches:
            for i in range(b.num_rows):
                group, block, name = part(b, i), part(b, i, "b_"), b["group"][i].as_py()
                score = matrix(b["x"], i) @ matrix(b["b_x"], i).T
                found = [held.pop(name)] if name in held else []
                for slot, allowed in enumerate(allow(group, block, score)):
                    line, column = best(score, allowed, block["id"], k)
                    found.append((group["place"][line], np.full(len(line), slot), block["id"][column], score[line, column], block["place"][column]))
                held[name] = highest(found, k)
                if len(held) > OPEN:
                    yield rows(held.pop(next(iter(held))))
        yield from map(rows, held.values())

    def rows(found: tuple) -> pa.RecordBatch:
        return pa.record_batch(dict(zip(("anchor", "slot", "id", "score", "place"), map(pa.array, found), strict=True)))

    wanted = (
        groups.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page").drop("low", "high")
        .mapInArrow(choose, "group long, block long")
    )
    content = blocks.select("block", *[F.col(c).alias(f"b_{c}") for c in ("id", "label", "x", "place")])
    found = wanted.join(groups, "group").join(content, "block").mapInArrow(read, "anchor long, slot long, id long, score double, place long")
    nth = F.row_number().over(W.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id", "place"))
    return found.withColumn("nth", nth).where(F.col("nth") <= k)


def write_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of rows (key, id, label, anchor, x), written as Parquet: their columns, zone map, number, and each row's place."""
    path = scratch_path(rows.sparkSession, "negatives")
    packed(rows, BLOCK).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    places = F.transform("id", lambda _, i: F.col("block") * BLOCK + i)
    return rows.sparkSession.read.parquet(path).withColumn("place", places)


def anchors_of(blocks: DataFrame, positives: int) -> DataFrame:
    """(key, id, label, x, place, least) of the anchors; least is the score of the last positive in an anchor's own block."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                chosen = np.flatnonzero(numbers(b["anchor"], i))
                label, x = numbers(b["label"], i), matrix(b["x"], i)
                score = np.where(label[chosen, None] == label, x[chosen] @ x.T, -np.inf)
                score[np.arange(len(chosen)), chosen] = -np.inf
                least = np.full(len(chosen), -np.inf)
                if score.shape[1] >= positives:
                    least = -np.partition(-score, positives - 1, axis=1)[:, positives - 1]
                yield pa.record_batch({c: b[c][i].values.take(pa.array(chosen)) for c in ("id", "label", "x", "place")} | {"least": least})

    found = blocks.mapInArrow(pick, "id long, label long, x binary, place long, least double")
    return found.select(F.col("place").alias("key"), "*")


def hard_negatives(
    df: DataFrame, anchor: Column, window: tuple[int, int] = (50, 95), vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` is true.

    A negative's score lies between the two percentages of the positive's score.
    """
    low, high = window
    good = df.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector).alias("vector"))
    good = good.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull())
    size = common_size(good, "vector")
    widest = good.select(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = floored(b["vector"], scale) + 0.0
            cells = np.clip((x / (scale * widest) + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
            columns = {"key": hilbert_key(cells), "x": x}
            yield pa.record_batch({n: pa.array([line.tobytes() for line in c], pa.binary()) for n, c in columns.items()} | {n: b[n] for n in ("id", "label", "anchor")})

    same_size = good.where(F.size("vector") == F.lit(size))
    blocks = write_blocks(same_size.mapInArrow(place, "key binary, x binary, id long, label long, anchor boolean"))
    anchors = cut(anchors_of(blocks, positives))

    def same_label(group: dict, block: dict, score: np.ndarray) -> list[np.ndarray]:
        return [(group["label"][:, None] == block["label"]) & (group["place"][:, None] != block["place"]) & (score >= group["least"][:, None])]

    close = cut(search(packed(anchors, GROUP), blocks, positives, lambda group, _, greatest: greatest >= group["least"][:, None], same_label))
    scores = close.groupBy("anchor").agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.get("scores", i), F.lit(float("nan"))))

    def windows(group: dict) -> list[np.ndarray]:
        return list(np.stack(group["positives"]).T[:, :, None])

    def in_reach(group: dict, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        return np.any([(100 * greatest >= low * s) & (100 * least <= high * s) & (low * s <= high * s) for s in windows(group)], axis=0)

    def in_window(group: dict, block: dict, score: np.ndarray) -> list[np.ndarray]:
        other = group["label"][:, None] != block["label"]
        return [other & (100 * score >= low * s) & (100 * score <= high * s) for s in windows(group)]

    ready = anchors.join(scores, anchors["place"] == scores["anchor"]).select("key", "id", "label", "x", "place", padded.alias("positives"))
    far = search(packed(ready, GROUP), blocks, negatives, in_reach, in_window)
    return (
        far.select("anchor", (F.col("slot") + 1).alias("slot"), F.col("nth").alias("rank"), F.col("id").alias("negative_id"), F.col("score").cast("long").alias("negative_score"))
        .join(close.select("anchor", F.col("nth").alias("slot"), F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score")), ["anchor", "slot"])
        .join(anchors.select(F.col("place").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
