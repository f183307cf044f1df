"""Capped fine totals over the owners' stored fines.

The owners are reduced to a histogram of fine amounts by an ordinary
distributed aggregation. Only histogram entries between 1 and the largest
cap can change a total, so at most ``max(caps)`` entries (and in practice a
few dozen) are gathered into one sorted array, over which the greedy walk of
`roadcam.functions.fines.capped_walk` runs once per cap. Caps are
parameters, so several caps are answered from one histogram in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcam.functions.fines import capped_walk, walk_steps
from roadcam.operators.ranking import global_rank, running_total
from roadcam.schemas import OWNER_KEY


def _cap_literal(cap: int | None):
    return F.lit(cap).cast("bigint")


def capped_totals(fines: DataFrame, caps: list[int | None]) -> DataFrame:
    """One row per distinct cap: ``max_fine_total``, ``total_fines``.

    ``fines`` has one ``fine`` per owner (nulls allowed, they are skipped).
    """
    distinct_caps: list[int | None] = []
    for cap in caps:
        if cap not in distinct_caps:
            distinct_caps.append(cap)
    positive_caps = [c for c in distinct_caps if c is not None and c > 0]
    ceiling = max(positive_caps) if positive_caps else 0

    amounts = fines.where(F.col("fine").isNotNull()).select(F.col("fine").cast("bigint").alias("fine"))
    hist = amounts.groupBy("fine").agg(F.count(F.lit(1)).alias("n"))
    usable = (F.col("fine") > 0) & (F.col("fine") <= ceiling)
    both = hist.agg(
        F.sort_array(F.collect_list(F.when(usable, F.struct("fine", "n"))), asc=False).alias("positives"),
        F.coalesce(F.sum(F.when(F.col("fine") < 0, F.col("fine") * F.col("n"))), F.lit(0)).cast("bigint").alias("neg"),
    )
    cap_array = F.array(*[_cap_literal(c) for c in distinct_caps])
    results = both.select(
        F.explode(
            F.transform(
                cap_array,
                lambda cap: F.struct(
                    cap.alias("max_fine_total"),
                    capped_walk(cap, F.col("positives"), F.col("neg")).alias("total_fines"),
                ),
            )
        ).alias("r")
    )
    return results.select("r.max_fine_total", "r.total_fines")


def capped_total(fines: DataFrame, cap: int | None) -> DataFrame:
    """The greedy total for one cap, as a one-row table."""
    return capped_totals(fines, [cap])


def fines_within_cap(owners: DataFrame, cap: int | None) -> DataFrame:
    """The owners whose fines make up the capped total, in the order they are taken.

    Equal fines are taken by owner key. The walk over the distinct amounts
    says how many owners of each amount fit; those owners are then numbered.
    Credits (negative fines) come last and count unless the cap was met exactly.
    """
    fined = owners.where(F.col("fine").isNotNull() & (F.col("fine") != 0)).select(*OWNER_KEY, "fine")
    usable = cap if cap is not None and cap > 0 else 0
    hist = fined.where((F.col("fine") > 0) & (F.col("fine") <= usable)).groupBy("fine").agg(F.count(F.lit(1)).alias("n"))
    walk = hist.agg(F.sort_array(F.collect_list(F.struct("fine", "n")), asc=False).alias("positives")).select(
        walk_steps(usable, F.col("positives")).alias("w")
    )
    steps = walk.select(F.explode("w.steps").alias("s")).select(F.col("s.fine").cast("int").alias("fine"), "s.taken")
    by_key = [F.col("fine").desc(), F.col("owner_state").asc(), F.col("owner_license_id").asc()]

    candidates = global_rank(fined.join(steps, "fine", "inner"), by_key, "_place")
    first = candidates.groupBy("fine").agg(F.min("_place").alias("_first"))
    charged = candidates.join(first, "fine", "inner").where(F.col("_place") - F.col("_first") < F.col("taken"))
    taken = charged.select(*OWNER_KEY, "fine")
    if usable > 0 and walk.select("w.total").first()[0] < usable:
        taken = taken.unionByName(fined.where(F.col("fine") < 0))
    summed = running_total(taken.withColumn("_sum", F.col("fine").cast("bigint")), by_key, "_sum", "running_total")
    return global_rank(summed, by_key, "position").select(
        F.col("position").cast("bigint"), *OWNER_KEY, F.col("fine").cast("int"), F.col("running_total").cast("bigint")
    )
