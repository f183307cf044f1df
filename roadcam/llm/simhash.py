"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has 64 bits; each is set if more than half of the
document's word shingles have it set in their hash. Similar texts differ in
few bits, so documents are linked when their fingerprints differ in at most
``radius`` bits, and everything reachable over links is one group.

Fingerprints are compared once however many documents share them. They are
split into radius + 2 blocks of bits: two fingerprints within the radius agree
in at least two blocks, so each pair of blocks is a shard key under which all
its candidates meet. A shard holds its fingerprints in a BK-tree, whose
children are keyed by their distance to the parent: a search follows only
edges within the radius of the distance it has found. The trees are built
where their shard is, because together they grow with the corpus.

Null texts are empty. A text without words has fingerprint zero and is linked
like any other. Repeated rows belong to one group; a group whose ids are all
null has a null component_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.llm.text import LOWER, cut, documents_of, keyed

SHINGLE = 3
RADIUS = 2
SEED = 42
LOW_BITS = np.uint64(0x0101010101010101)


def majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are those set in more than half of the hashes.

    Eight bits are counted at once in the eight bytes of a number, 255 hashes
    at a time so that no byte runs over.
    """
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    rows.ravel()[: len(hashes)] = hashes
    out = 0
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & LOW_BITS).sum(axis=1).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(sums * 2 > len(hashes)):
            out |= 1 << (8 * int(byte) + bit)
    return out


def fingerprint_of(text: bytes, shingle: int = SHINGLE) -> int:
    """Fingerprint of a UTF-8 text; A-Z count as a-z."""
    found = text.translate(LOWER.tobytes()).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(found))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    return majority(np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64))


def fingerprint(text: str, shingle: int = SHINGLE):
    """Column expression: the fingerprint of the text in this column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def tree_links(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Pairs within the radius among these distinct codes, by a BK-tree that grows as it is searched."""
    root = (codes[0], {})
    for code in codes[1:]:
        look = [root]
        while look:
            other, children = look.pop()
            away = (code ^ other).bit_count()
            if away <= radius:
                yield code, other
            look += [children[d] for d in range(away - radius, away + radius + 1) if d in children]
        at = root
        while (away := (code ^ at[0]).bit_count()) in at[1]:
            at = at[1][away]
        at[1][away] = (code, {})


def near_links(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(a, b): all pairs of different fingerprints in column ``code`` that differ in at most radius bits, each once."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    shards = codes.select("code").distinct().select("code", F.explode(keys).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = [], None
        for batch in batches:
            table, bits, code = (np.asarray(batch[k]) for k in ("table", "bits", "code"))
            starts = np.flatnonzero(np.concatenate(([True], (table[1:] != table[:-1]) | (bits[1:] != bits[:-1])))) if len(code) else []
            found = []
            for a, b in zip(starts, [*starts[1:], len(code)], strict=True):
                if shard != (table[a], bits[a]):
                    if len(held) > 1:
                        found += tree_links(held, radius)
                    held, shard = [], (table[a], bits[a])
                held += code[a:b].view(np.uint64).tolist()
            yield links(found)
        if len(held) > 1:
            yield links(list(tree_links(held, radius)))

    def links(found: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.record_batch({"a": pa.array(ends.min(axis=1)), "b": pa.array(ends.max(axis=1))})

    return (
        shards.select("shard.table", "shard.bits", "code").repartition("table", "bits").sortWithinPartitions("table", "bits", "code")
        .mapInArrow(search, "a long, b long").distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected links (a, b): root is the smallest node it can reach.

    Each round a node, and the root it has so far, take the smallest root among
    its neighbours; then every node takes its root's root. That halves long
    chains, so the rounds grow with the logarithm of the longest one.
    """
    both = cut(links.select("a", "b").union(links.select("b", "a")))
    roots = cut(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
    while True:
        offers = (
            both.join(roots.select(F.col("node").alias("b"), F.col("root").alias("offer")), "b").groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
            .join(roots, "node").select("node", "root", F.least("offer", "root").alias("offer"))
        )
        hooked = offers.select("node", "offer").union(offers.select("root", "offer")).groupBy("node").agg(F.min("offer").alias("root"))
        jumped = hooked.join(hooked.select(F.col("node").alias("root"), F.col("root").alias("next")), "root").select("node", F.col("next").alias("root"))
        after = cut(jumped)
        if after.exceptAll(roots).isEmpty():
            return after
        roots = after


def with_roots(codes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add root, the smallest fingerprint of the group, to rows with a fingerprint in column ``code``."""
    roots = components(near_links(codes, radius)).select(F.col("node").alias("code"), "root")
    return codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(doc_id, code, component_id) for each row of docs (doc_id, text)."""
    marked = cut(docs.select("doc_id", fingerprint("text", shingle).alias("code")))
    grouped = with_roots(marked.groupBy("code").agg(F.min("doc_id").alias("first")), radius)
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(smallest, "root").select("code", "component_id"), "code").select("doc_id", "code", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint (hexadecimal), component_id (its smallest doc_id)."""
    found = near_duplicates(documents_of(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents with one left of each near-duplicate group: that with the smallest id, null ids last, then by a hash of the text."""
    rows = keyed(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", F.xxhash64("doc.text").alias("text"), "row")
    marked = rows.select(fingerprint("doc.text", shingle).alias("code"), order.alias("at"))
    codes = cut(marked.groupBy("code").agg(F.min("at").alias("first")))
    keep = with_roots(codes, radius).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return rows.join(keep, "row", "left_semi").select("doc.*")
