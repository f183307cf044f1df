"""The road network: highways linked by interchanges.

Nodes are highways; an interchange links its two highways when both of its
exits exist (and, for driving, are open). Connected components and shortest
hop counts are found by iterative frontier expansion: every round is one
join of the frontier with the edge list and an anti join with what is
already known, and the loop stops when a round adds nothing. The number of
rounds is the graph's diameter; lineage is cut with a checkpoint every few
rounds so plans stay small however long the loop runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcam.session import checkpoint_root

CUT_EVERY = 4


def _cut(df: DataFrame, step: int) -> DataFrame:
    if step % CUT_EVERY == 0:
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


def highway_links(highways: DataFrame, exits: DataFrame, interchanges: DataFrame, open_only: bool = False) -> DataFrame:
    """Directed edges (src, dst) between different known highways."""
    ex = exits.select("highway_num", "exit_num", "is_exit_open")
    if open_only:
        ex = ex.where(F.col("is_exit_open") == F.lit(True))
    ex = ex.select("highway_num", "exit_num").distinct()
    e1 = ex.select(F.col("highway_num").alias("highway_num1"), F.col("exit_num").alias("exit_num1"))
    e2 = ex.select(F.col("highway_num").alias("highway_num2"), F.col("exit_num").alias("exit_num2"))
    linked = (
        interchanges.join(e1, ["highway_num1", "exit_num1"], "left_semi")
        .join(e2, ["highway_num2", "exit_num2"], "left_semi")
        .where(F.col("highway_num1") != F.col("highway_num2"))
    )
    if highways is not None:
        hw = highways.select("highway_num")
        linked = (
            linked.join(hw.withColumnRenamed("highway_num", "highway_num1"), "highway_num1", "left_semi")
            .join(hw.withColumnRenamed("highway_num", "highway_num2"), "highway_num2", "left_semi")
        )
    forward = linked.select(F.col("highway_num1").alias("src"), F.col("highway_num2").alias("dst"))
    backward = linked.select(F.col("highway_num2").alias("src"), F.col("highway_num1").alias("dst"))
    return forward.unionByName(backward).distinct()


def hop_distances(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest links from each source (column ``src``) to every reachable node.

    Returns (src, node, hops), the source itself included at 0 hops.
    """
    known = sources.select("src", F.col("src").alias("node"), F.lit(0).alias("hops")).distinct()
    frontier = known
    step = 0
    while True:
        step += 1
        reached = (
            frontier.join(edges.withColumnRenamed("src", "node"), "node", "inner")
            .select("src", F.col("dst").alias("node"))
            .distinct()
            .join(known, ["src", "node"], "left_anti")
            .withColumn("hops", F.lit(step))
        )
        reached = _cut(reached, step)
        if reached.isEmpty():
            return known
        known = _cut(known.unionByName(reached), step)
        frontier = reached


def highway_network_components(highways: DataFrame, exits: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Each highway with the smallest highway number of its component and
    the component's size."""
    edges = highway_links(highways, exits, interchanges)
    labels = highways.select("highway_num", F.col("highway_num").alias("component_id"))
    step = 0
    while True:
        step += 1
        offered = (
            labels.join(edges.withColumnRenamed("src", "highway_num"), "highway_num", "inner")
            .groupBy(F.col("dst").alias("highway_num"))
            .agg(F.min("component_id").alias("offer"))
        )
        updated = labels.join(offered, "highway_num", "left").select(
            "highway_num", F.least(F.col("component_id"), F.coalesce(F.col("offer"), F.col("component_id"))).alias("component_id")
        )
        updated = _cut(updated, step)
        changed = updated.join(labels, ["highway_num", "component_id"], "left_anti")
        if changed.isEmpty():
            break
        labels = updated
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id", "inner").select(
        "highway_num", "component_id", F.col("component_size").cast("bigint")
    )


def highway_hop_distance(highways: DataFrame, exits: DataFrame, interchanges: DataFrame) -> DataFrame:
    edges = highway_links(highways, exits, interchanges)
    sources = highways.select(F.col("highway_num").alias("src"))
    dist = hop_distances(sources, edges)
    return dist.where(F.col("src") != F.col("node")).select(
        F.col("src").alias("from_highway"), F.col("node").alias("to_highway"), F.col("hops").cast("int")
    )


def reachable_exits(exits: DataFrame, interchanges: DataFrame, starts: DataFrame) -> DataFrame:
    """Exits reachable from each start exit (columns ``start_highway``,
    ``start_exit``) along highways and through interchanges whose two exits
    are both open; ``interchanges_used`` counts the fewest interchanges."""
    valid = starts.join(
        exits.select(F.col("highway_num").alias("start_highway"), F.col("exit_num").alias("start_exit")).distinct(),
        ["start_highway", "start_exit"], "left_semi",
    )
    sources = valid.select("start_highway", "start_exit", F.col("start_highway").alias("src"))
    edges = highway_links(None, exits, interchanges, open_only=True)
    dist = hop_distances(sources.select("src").distinct(), edges)
    ex = exits.select(F.col("highway_num").alias("node"), "exit_num").distinct()
    return (
        sources.join(dist, "src", "inner")
        .join(ex, "node", "inner")
        .select(
            "start_highway", "start_exit",
            F.col("node").alias("highway_num"), "exit_num", F.col("hops").cast("int").alias("interchanges_used"),
        )
    )
