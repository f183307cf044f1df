"""Exit status: closed exits, bulk opening, per-state counts, interchanges.

``is_exit_open`` is three-valued: false is closed, null is unknown. Only
known-closed exits are counted or opened; an unknown state stays unknown.
Opening is expressed as a new exits table computed from the input snapshot,
and the count of opened exits comes from that same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcam.operators.ranking import global_rank

EXIT_COLUMNS = ["highway_num", "exit_num", "description", "mile_marker", "exit_city", "exit_state", "is_exit_open"]


def _highway_requests(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("highway_num").cast("bigint").alias("highway_num")).distinct()


def closed_exits(exits: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Exits known to be closed, on all highways or on the requested ones."""
    closed = exits.where(F.col("is_exit_open") == F.lit(False))
    if requests is not None:
        closed = closed.join(_highway_requests(requests), "highway_num", "left_semi")
    return closed.select(*EXIT_COLUMNS)


def closed_exit_count(highways: DataFrame, exits: DataFrame) -> DataFrame:
    """Closed exits per highway in highways, 0 when none."""
    counts = closed_exits(exits).groupBy("highway_num").agg(F.count(F.lit(1)).alias("n"))
    return highways.select("highway_num").join(counts, "highway_num", "left").select(
        "highway_num", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("closed_exits")
    )


def exits_after_opening(highways: DataFrame, exits: DataFrame, requests: DataFrame) -> DataFrame:
    """The whole exits table with the closed exits of requested, known
    highways opened. Same row count as the input; idempotent."""
    chosen = _highway_requests(requests).join(highways.select("highway_num"), "highway_num", "left_semi")
    flagged = exits.join(chosen.withColumn("_open_it", F.lit(True)), "highway_num", "left")
    opened = F.when(F.col("_open_it") & (F.col("is_exit_open") == F.lit(False)), F.lit(True)).otherwise(
        F.col("is_exit_open")
    )
    return flagged.withColumn("is_exit_open", opened).select(*EXIT_COLUMNS)


def exits_opened(highways: DataFrame, exits: DataFrame, requests: DataFrame) -> DataFrame:
    """Per distinct requested highway: closed exits it had, or -1 if unknown."""
    req = _highway_requests(requests)
    known = highways.select("highway_num", F.lit(True).alias("_known"))
    counts = closed_exits(exits, req).groupBy("highway_num").agg(F.count(F.lit(1)).alias("n"))
    return (
        req.join(known, "highway_num", "left")
        .join(counts, "highway_num", "left")
        .select(
            "highway_num",
            F.when(F.col("_known"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(-1)).cast("bigint").alias("exits_opened"),
        )
    )


def exit_status_by_state(exits: DataFrame) -> DataFrame:
    """Open, closed and unknown exits per state code (null is its own row)."""
    state = F.col("is_exit_open")
    return exits.groupBy(F.rtrim("exit_state").alias("exit_state")).agg(
        F.count(F.lit(1)).alias("exits"),
        F.count(F.when(state == F.lit(True), 1)).alias("open"),
        F.count(F.when(state == F.lit(False), 1)).alias("closed"),
        F.count(F.when(state.isNull(), 1)).alias("unknown"),
    )


def interchange_status(exits: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Per interchange: the state of both its exits and whether it is usable."""
    ex = exits.select("highway_num", "exit_num", "is_exit_open").distinct()
    e1 = ex.select(
        F.col("highway_num").alias("highway_num1"), F.col("exit_num").alias("exit_num1"),
        F.col("is_exit_open").alias("exit1_open"),
    )
    e2 = ex.select(
        F.col("highway_num").alias("highway_num2"), F.col("exit_num").alias("exit_num2"),
        F.col("is_exit_open").alias("exit2_open"),
    )
    return (
        interchanges.join(e1, ["highway_num1", "exit_num1"], "left")
        .join(e2, ["highway_num2", "exit_num2"], "left")
        .select(
            "highway_num1", "exit_num1", "highway_num2", "exit_num2", "exit1_open", "exit2_open",
            F.coalesce(F.col("exit1_open") & F.col("exit2_open"), F.lit(False)).alias("usable"),
        )
    )


def opening_order(highways: DataFrame, requests: DataFrame) -> DataFrame:
    """``version, highway_num`` of the requests that name a known highway.

    ``requests`` holds ``highway_num`` and its place ``seq`` in the list.
    """
    known = requests.join(highways.select("highway_num").distinct(), "highway_num", "left_semi")
    return global_rank(known, [F.col("seq").asc()], "version").select(F.col("version").cast("int"), "highway_num")


def exit_versions(exits: DataFrame, openings: DataFrame) -> DataFrame:
    """The whole exits table after each opening, with the ``version`` it belongs to.

    An exit that is known to be closed is open from the first version that
    opens its highway.
    """
    count = openings.count()
    first = openings.groupBy("highway_num").agg(F.min("version").alias("_first"))
    every = F.sequence(F.lit(1), F.lit(count)) if count else F.array().cast("array<int>")
    opened = (F.col("is_exit_open") == F.lit(False)) & (F.col("version") >= F.col("_first"))
    return (
        exits.join(first, "highway_num", "left")
        .withColumn("version", F.explode(every))
        .withColumn("is_exit_open", F.when(opened, F.lit(True)).otherwise(F.col("is_exit_open")))
        .select("version", *EXIT_COLUMNS)
    )


def exit_changes(exits: DataFrame, openings: DataFrame) -> DataFrame:
    """Per version: the highway asked for and the exits that this opening changed."""
    first = openings.groupBy("highway_num").agg(F.min("version").alias("version"))
    changed = (
        closed_exits(exits).join(first, "highway_num", "inner")
        .groupBy("version").agg(F.sort_array(F.collect_set("exit_num")).alias("_changed"))
    )
    nums = F.coalesce(F.col("_changed"), F.array().cast("array<bigint>"))
    return openings.join(changed, "version", "left").select(
        "version", "highway_num", F.size(nums).cast("bigint").alias("exits_opened"), nums.alias("changed_exits")
    )
