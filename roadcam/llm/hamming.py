"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, and every segment is a table from its
value to the codes that have it. If two codes differ in d bits, some segment
differs in at most d / segments bits. So a search looks up all values within
radius 0 of the query's segments, then radius 1 and so on: after radius r it
has seen every code within segments * (r + 1) - 1 bits. A query is done once
its k-th neighbour, verified over all 64 bits, is within that distance.

Rows with equal codes are one entry of the index that knows their count and
the smallest ids, which is all that k neighbours can need, so no table entry
grows with copies of a popular vector. Probes meet the index in a join on
segment and value, and queries that are done leave the next round.

Ties go to the smaller id. A row is not its own neighbour, but another row with
the same vector is. A null or empty vector has no code: it is no neighbour and
as a query finds nothing. If there are fewer than k other rows, all are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadcam.llm.text import cut

SEGMENTS = 4
NEIGHBOURS = 10


def sign_code(vector: str):
    """Column expression: 64 bits that say which components are positive; in longer vectors every 64th adds to the same bit."""

    @F.arrow_udf("long")
    def signs(vectors: pa.Array) -> pa.Array:
        codes = []
        for v in vectors:
            values = np.nan_to_num(np.array(v.values.fill_null(0), np.float64)) if v.is_valid else np.zeros(0)
            bits = np.pad(values, (0, -len(values) % 64)).reshape(-1, 64).sum(axis=0) > 0
            codes.append(int(np.packbits(bits, bitorder="little").view(np.int64)[0]) if len(values) else None)
        return pa.array(codes, pa.int64())

    return signs(vector)


def _segments(code: np.ndarray, segments: int) -> list[np.ndarray]:
    width = 64 // segments
    return [(code.view(np.uint64) >> np.uint64(width * s)).astype(np.int64) & ((1 << width) - 1) for s in range(segments)]


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, segments: int = SEGMENTS) -> DataFrame:
    """(query_id, id, distance, rank): the k nearest rows of codes (id, code) for each row of queries (id, code).

    segments divides 64; with n codes, 64 / log2(n) is a good choice.
    """
    width = 64 // segments

    def parts(code: Column) -> list[Column]:
        return [F.shiftrightunsigned(code, width * s).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)]

    def probes(radius: int):
        flips = np.array([f for f in range(1 << width) if f.bit_count() == radius], np.int64)

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for query in np.asarray(b["query"]).reshape(-1, 1):
                    values = np.concatenate([v ^ flips for v in _segments(query, segments)])
                    yield pa.record_batch({
                        "segment": pa.array(np.repeat(np.arange(segments, dtype=np.int32), len(flips))),
                        "value": pa.array(values), "query": pa.array(np.full(len(values), query[0])),
                    })

        return look

    known = codes.where("id IS NOT NULL AND code IS NOT NULL")
    places = W.partitionBy("code", "part").orderBy("id")
    parted = known.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(256))).withColumn("place", F.row_number().over(places)).where(F.col("place") <= k + 1)
    copies = cut(
        parted.withColumn("place", F.row_number().over(W.partitionBy("code").orderBy("id"))).where(F.col("place") <= k + 1)
        .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )
    index = cut(copies.select(
        "code", F.element_at("ids", 1).alias("first"), F.size("ids").alias("rows"), F.posexplode(F.array(*parts(F.col("code")))).alias("segment", "value"),
    ))
    asked = cut(queries.where("code IS NOT NULL").select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct())
    # A row without a code, further away than any other, keeps queries that have found nothing yet.
    nothing = [F.lit(None).cast("long").alias("code"), F.lit(None).cast(codes.schema["id"].dataType).alias("first"), F.lit(0).alias("rows"), F.lit(65).alias("distance")]
    best, found = asked.select("query").distinct().select("query", *nothing), []
    still = best
    closest, whole = W.partitionBy("query").orderBy("distance", "first", "code"), W.partitionBy("query")
    apart = F.col("query").bitwiseXOR(F.col("code"))
    for radius in range(width + 1):
        differ = F.array(*[F.bit_count(part) for part in parts(apart)])
        # Of the segments that lead to a code, only the first of the closest ones reports it, so none is seen twice.
        seen = (
            still.select("query").mapInArrow(probes(radius), "segment int, value long, query long").join(index, ["segment", "value"])
            .where((F.array_min(differ) == radius) & (F.array_position(differ, radius) == F.col("segment") + 1))
            .select("query", "code", "first", "rows", F.bit_count(apart).alias("distance"))
        )
        covered = F.when(F.col("distance") < segments * (radius + 1), F.col("rows")).otherwise(0)
        best = cut(
            best.union(seen).withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k + 1)
            .withColumn("done", F.sum(covered).over(whole) > k)
        )
        found.append(best.where("done") if radius < width else best)
        still = best.where("place = 1 AND NOT done")
        if still.isEmpty():
            break
        best = best.where("NOT done").drop("place", "done")
    found = reduce(DataFrame.union, found)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("distance", "id"))
    return (
        asked.join(found.select("query", "code", "distance"), "query").join(copies, "code")
        .select("query_id", F.explode("ids").alias("id"), "distance").where("id != query_id")
        .withColumn("rank", rank).where(F.col("rank") <= k)
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors, by sign bits, of every embedding whose id is divisible by 100."""
    codes = cut(spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code")))
    return nearest(codes, codes.where("id % 100 = 0"))
