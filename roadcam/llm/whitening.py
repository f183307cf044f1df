"""Whiten embeddings with components from an exact characteristic polynomial.

Components are scaled and rounded down to whole numbers, so counts, sums and
products over all vectors are exact, whatever the order in which tasks add
them. That gives the scatter matrix, the covariance times the squared number
of vectors, in whole numbers.

Its characteristic polynomial is found modulo many primes, each by reducing the
matrix to Hessenberg form; the primes are spread over the cluster. The Chinese
remainder theorem joins the remainders to the exact coefficients. All roots of
the polynomial are real, so by Descartes' rule the sign changes after a shift
by x count the roots above x, and halving intervals isolates every root to more
digits than a double holds. Inverse iteration in the null space of the matrix
less a root gives its component; components of equal roots are made orthogonal.

Vectors that are null, empty or hold a null or non-finite number take no part,
nor do those whose length differs from most. Where all vectors agree there is nothing to divide by: such
components are null. Repeated vectors count as often as they occur. The
matrix depends on the vector length only, never on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcam.llm.vectors import common_size, floored, usable

SCALE = 64
COMPONENTS = 32
#: Bits behind the point of a root.
FRACTION = 64
#: Up to here products of a thousand rows add up exactly in doubles.
SMALL = 1 << 21
ROWS = 1000


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: rows of ``components`` are unit eigenvectors, ``roots`` the scatter's eigenvalues."""

    n: int
    sums: list[int]
    roots: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None


# ------------------------------------------------------------- exact sums


def scatter(vectors: DataFrame, size: int, scale: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, sums, and n times the sums of products less the products of sums, as whole numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for b in batches:
            for k in range(0, b.num_rows, ROWS):
                x = floored(b["vector"].slice(k, ROWS), scale)
                x = np.hstack([np.ones((len(x), 1)), x])
                if np.abs(x).max(initial=0) < SMALL:
                    total += (x.T @ x).astype(np.int64).astype(object)
                else:
                    whole = np.vectorize(int, otypes=[object])(x)
                    total += whole.T @ whole
        i, j = np.triu_indices(size + 1)
        if total[0, 0]:
            yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": pa.array([str(t) for t in total[i, j]])})

    parts = vectors.mapInArrow(add, "i int, j int, total string").select("i", "j", F.col("total").cast("decimal(38,0)"))
    sums = np.zeros((size + 1, size + 1), object)
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[r["i"], r["j"]] = sums[r["j"], r["i"]] = int(r["total"])
    n, first = sums[0, 0], sums[0, 1:]
    return n, list(first), n * sums[1:, 1:] - np.outer(first, first)


# -------------------------------------------- characteristic polynomial


def is_prime(n: int) -> bool:
    """Miller-Rabin, exact for odd n below 2**32 with these bases."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bits: float) -> list[int]:
    """The largest primes below 2**31 whose product has more than this many bits."""
    found, n = [], (1 << 31) - 1
    while sum(map(math.log2, found)) <= bits:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of det(x - matrix) modulo a prime below 2**31."""
    h = np.array(matrix % p, np.int64)
    n = len(h)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        by = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - by[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * by % p).sum(axis=1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        weight, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = h[i, k] * product % p
            product = product * int(h[i, i - 1]) % p if i else product
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weight[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, of det(x - matrix) for a scatter matrix of whole numbers."""
    n, trace = len(matrix), int(np.trace(matrix))
    # With no negative roots, the mean of the roots bounds every coefficient.
    mean = math.log2(max(trace, 1)) - math.log2(n)
    bits = max(math.log2(math.comb(n, k)) + k * max(mean, 0) for k in range(n + 1)) + 2
    primes = primes_beyond(bits)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for p in b["p"].to_pylist():
                yield pa.record_batch({"p": [p], "remainders": [polynomial_modulo(matrix, p).tolist()]})

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 64)).mapInArrow(reduce, "p long, remainders array<long>").collect()
    product, joined = math.prod(primes), [0] * (n + 1)
    for r in rows:
        rest = product // r["p"]
        unit = rest * pow(rest, -1, r["p"])
        joined = [c + x * unit for c, x in zip(joined, r["remainders"], strict=True)]
    return [c - product if 2 * c > product else c for c in (c % product for c in joined)]


# ------------------------------------------------------------------ roots


def roots_above(poly: list[int], x: int) -> int:
    """How many roots, counted as often as they occur, exceed x, if all roots are real."""
    shifted = list(poly)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += x * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(poly: list[int], highest: int, count: int) -> list[int]:
    """The largest roots in falling order, times 2**FRACTION, as often as they occur; all lie from 0 to ``highest``.

    Intervals, open below, are halved until a double cannot tell their ends apart.
    """
    n = len(poly) - 1
    poly = [c << FRACTION * (n - i) for i, c in enumerate(poly)]

    def value(x: int) -> int:
        total = 0
        for c in reversed(poly):
            total = total * x + c
        return total

    found: list[int] = []
    todo = [(-1, highest << FRACTION, n, 0)]  # with the number of roots above either end
    while todo and len(found) < count:
        low, high, above_low, above_high = todo.pop()
        inside = above_low - above_high
        if not inside:
            continue
        while high - low > 1 + (max(low, 0) >> 60):
            middle = (low + high) // 2
            if inside > 1:
                above = roots_above(poly, middle)
                todo.append((low, middle, above_low, above))
                low, above_low, inside = middle, above, above - above_high
                if not inside:
                    break
            else:  # the sign between a root and the next one above it follows from the roots above
                at = value(middle)
                low, high = (low, middle) if not at or (at > 0) == (above_high % 2 == 0) else (middle, high)
        found += [high] * inside
    return found[:count]


def eigenvectors(matrix: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """A unit vector for each root of a symmetric matrix, in rows, orthogonal to each other."""
    size, draw = np.abs(matrix).max(), np.random.default_rng(0)
    found = np.zeros((0, len(matrix)))
    for root in roots:
        vector = draw.standard_normal(len(matrix))
        shift = root
        for _ in range(4):
            while True:
                try:
                    vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
                    break
                except np.linalg.LinAlgError:  # the root fits so well that nothing is left to divide by
                    shift += size * 1e-15
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        found = np.vstack([found, vector])
    return found


# -------------------------------------------------------------- transform


def fit(vectors: DataFrame, size: int, components: int = COMPONENTS, scale: int = SCALE) -> Whitening | None:
    """The transform that whitens (vector), each of ``size`` numbers; None without vectors."""
    n, sums, exact = scatter(vectors, size, scale)
    if not n:
        return None
    trace = int(np.trace(exact))
    components = min(components, size)
    if not trace:  # all vectors are equal
        return Whitening(n, sums, np.zeros(components), np.eye(components, size), np.zeros(components), 0.0)
    whole = largest_roots(characteristic_polynomial(vectors.sparkSession, exact), trace, components)
    roots = np.array([r / (1 << FRACTION) for r in whole])
    model = Whitening(n, sums, roots, eigenvectors(exact.astype(np.float64), roots), roots / trace)
    return replace(model, identity_error=identity_error(vectors, model, scale))


def from_mean(vectors: pa.Array, model: Whitening, scale: int) -> np.ndarray:
    """n times each vector less the sums, exact: whole numbers, as int64 where they fit."""
    x = floored(vectors, scale)
    if np.abs(x).max(initial=0) * model.n < 1 << 61:
        return x.astype(np.int64) * model.n - np.array(model.sums, np.int64)
    return np.vectorize(int, otypes=[object])(x) * model.n - np.array(model.sums, object)


def whitened(centred: np.ndarray, model: Whitening) -> np.ndarray:
    """Components of unit variance; NaN for those without variance."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(model.roots > 0, centred.astype(np.float64) @ model.components.T / np.sqrt(model.roots), np.nan)


def identity_error(vectors: DataFrame, model: Whitening, scale: int) -> float:
    """Largest difference between the covariance of the whitened vectors, as measured, and the identity."""
    kept = np.flatnonzero(model.roots > 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(kept), len(kept)))
        for b in batches:
            w = whitened(from_mean(b["vector"], model, scale), model)[:, kept]
            total += w.T @ w
        i, j = np.triu_indices(len(kept))
        if total.any():
            yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": total[i, j]})

    covariance = vectors.mapInArrow(add, "i int, j int, total double").groupBy("i", "j").agg((F.sum("total") / model.n).alias("c"))
    return covariance.agg(F.max(F.abs(F.col("c") - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0)))).first()[0] or 0.0


def whiten(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> tuple[DataFrame, Whitening | None]:
    """(``row``: all columns of a usable vector, deviation, whitened: its components), and the fitted transform.

    deviation is the squared distance from the mean times the squared number of
    vectors, in whole scaled numbers; null where it does not fit a long.
    """
    good = df.where(usable(F.col(f"`{vector}`")))
    size = common_size(good, f"`{vector}`")
    rows = good.where(F.size(f"`{vector}`") == F.lit(size)).select(F.struct("*").alias("row"), F.col(f"`{vector}`").alias("vector"))
    model = None if size is None else fit(rows.select("vector"), size, components, scale)

    @F.arrow_udf("struct<deviation:bigint,whitened:array<double>>")
    def transform(vectors: pa.Array) -> pa.Array:
        centred = from_mean(vectors, model, scale)
        if centred.dtype == object or float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] >= 1 << 62:
            squares = [s if s < 1 << 63 else None for s in (centred.astype(object) ** 2).sum(axis=1)]
        else:
            squares = (centred**2).sum(axis=1)
        values = whitened(centred, model)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), pa.array(values.ravel(), from_pandas=True))
        return pa.StructArray.from_arrays([pa.array(squares, pa.int64()), lists], ["deviation", "whitened"])

    if model is None:
        return rows.select("row", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened")), None
    return rows.select("row", transform("vector").alias("t")).select("row", "t.*"), model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every component of every embedding: vec_id, component, n, deviation, whitened, explained, identity_error."""
    rows, model = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    n, error, explained = (model.n, model.identity_error, model.explained.tolist()) if model else (0, 0.0, [])
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
