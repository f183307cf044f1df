"""Fine tiers and the greedy capped total.

Tiers: one violation costs 10, two cost 40, and from three on every
violation costs 50 (so three cost 150). The tier's rate applies to all of an
owner's violations.

The capped total walks the fines from the largest down, adds a fine when it
still fits under the cap, skips it otherwise and carries on, and stops as
soon as the sum equals the cap. It is neither a running sum nor a best fit:
fines 150, 40, 40, 10 under a cap of 210 give 200.

Equal fines can be taken together, so the walk runs over a histogram of
distinct fine amounts instead of over owners. Only fines between 1 and the
cap can ever be added, so the histogram holds at most ``min(cap, distinct
fines)`` entries, whatever the number of owners; negative fines (credits)
enter as one sum at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tier_fine(n: Column) -> Column:
    """The fine for ``n`` violations: 0, 10, 40, or 50 per violation from 3."""
    rate = F.when(n >= 3, 50).when(n == 2, 20).when(n == 1, 10).otherwise(0)
    return n * rate


def capped_walk(cap: Column, positives: Column, negative_sum: Column) -> Column:
    """The greedy total for one cap.

    ``positives`` is an array of ``struct(fine, n)`` with ``fine > 0``,
    sorted by fine descending; ``negative_sum`` is the sum of negative fines
    (0 when none). A cap <= 0 gives -1 and a null cap gives 0.
    """
    start = F.lit(0).cast("bigint")

    def step(total: Column, item: Column) -> Column:
        fine = item["fine"].cast("bigint")
        left = cap - total
        room = ((left - left % fine) / fine).cast("bigint")
        take = F.least(item["n"], room)
        return F.when(total >= cap, total).otherwise(total + fine * take)

    walked = F.aggregate(positives, start, step)
    finished = F.when(walked == cap, walked).otherwise(walked + negative_sum)
    return F.when(cap.isNull(), F.lit(0).cast("bigint")).when(cap <= 0, F.lit(-1).cast("bigint")).otherwise(finished)


def walk_steps(cap: int, positives: Column) -> Column:
    """What the walk takes: ``struct(total, steps)``, with a ``struct(fine,
    taken)`` in ``steps`` for every amount of which owners are taken.

    ``positives`` is as in `capped_walk`.
    """
    limit = F.lit(cap).cast("bigint")
    start = F.struct(
        F.lit(0).cast("bigint").alias("total"), F.array().cast("array<struct<fine:bigint,taken:bigint>>").alias("steps")
    )

    def visit(state: Column, item: Column) -> Column:
        fine = item["fine"].cast("bigint")
        left = limit - state["total"]
        taken = F.least(item["n"], ((left - left % fine) / fine).cast("bigint"))
        this = F.struct(fine.alias("fine"), taken.alias("taken"))
        return F.struct(
            (state["total"] + fine * taken).alias("total"),
            F.when(taken > 0, F.concat(state["steps"], F.array(this))).otherwise(state["steps"]).alias("steps"),
        )

    return F.aggregate(positives, start, visit)
