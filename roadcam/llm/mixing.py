"""Mix sources to target weights along a curriculum that changes during training.

Every source has a weight at the start and at the end of training and changes
evenly in between. The integral of that schedule is the source's demand: how
many of its words training has used up to any moment. Documents of a source
stand in a fixed random order; inverting the demand at the word where a
document begins gives the moment it is needed, its training position between
0 and 1. Sorting all sources by position yields the training order, written in
ranges by as many tasks as the cluster has.

Sizes are words. A source gives each document at most max_repeats times; what
it cannot supply is shared among the others by weight. The last document a
source gives may be used in part, so that the source meets its target to the
word.

A null text has size 0, a null source is a source of its own, and a source
without words has target 0. Documents without words are never taken. Repeated
rows are documents like any other. An empty table gives an empty mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadcam.llm.text import cut, documents_of, word_count

#: Weight at the start and at the end for the first, second and third source, and so on in turn.
#: Their means are 3, 1 and 2: the first kind fades out, the second comes in late, the third is steady.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
#: Words of the mixture, as a share of the words there are.
SHARE = 1.5
MAX_REPEATS = 2
#: A source's random order is cut into this many runs, so that no task sums up a whole source.
RUNS = 4096


def source_targets(sizes: DataFrame, schedules=SCHEDULES, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target, w0, w1) from (source, size) rows: one row per source.

    Targets fill up like water: target = min(max_repeats * size, level * weight)
    at the one level where they add up to the mixture. With sources in the order
    in which they run dry, the level is the highest of the levels that result
    if only the first k of them had run dry.
    """
    order, filled = W.orderBy(F.col("source").asc_nulls_last()), W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(schedules)

    def pick(k: int) -> Column:
        return F.element_at(F.array(*[F.lit(float(s[k])) for s in schedules]), turn + 1)

    everything = W.partitionBy()
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumns({"w0": pick(0), "w1": pick(1)})
        .withColumns({"weight": (F.col("w0") + F.col("w1")) / 2, "most": F.col("source_size") * float(max_repeats)})
        .withColumn("dry", F.sum("most").over(filled.rowsBetween(W.unboundedPreceding, 0)) - F.col("most"))
        .withColumn("open", F.sum("weight").over(filled.rowsBetween(0, W.unboundedFollowing)))
        .withColumn("level", F.max((F.sum("source_size").over(everything) * share - F.col("dry")) / F.col("open")).over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"), "w0", "w1")
    )


def moment(used: Column, w0: Column, w1: Column) -> Column:
    """When a source has given this share of its words: the inverse of its integrated schedule."""
    area = used * (w0 + w1) / 2
    return F.least(F.lit(1.0), 2 * area / (w0 + F.sqrt(w0 * w0 + 2 * (w1 - w0) * area)))


def mix(docs: DataFrame, size: Column, **options) -> DataFrame:
    """Plan the mixture of documents that have the columns doc_id and source.

    Returns one row per document: ``doc`` (all columns it came with), size,
    source_size, target and ``uses``, an array of (position, words) with an
    entry for each time the document is taken, in order of position.
    """
    order = F.xxhash64("doc_id", size)
    rows = docs.select(F.struct("*").alias("doc"), "source", size.alias("size"), order.alias("place"), F.col("doc_id").alias("tie"))
    rows = rows.withColumns({"key": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")), "run": F.pmod(F.shiftright("place", 40), F.lit(RUNS))})
    runs = cut(rows.groupBy("source", "key", "run").agg(F.sum("size").alias("size")))
    targets = source_targets(runs, **options).withColumn("key", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))).drop("source")
    by_run = W.partitionBy("key").orderBy("run").rowsBetween(W.unboundedPreceding, 0)
    offsets = runs.select("key", "run", (F.sum("size").over(by_run) - F.col("size")).alias("before")).join(targets, "key")
    inside = W.partitionBy("key", "run").orderBy("place", "tie").rowsBetween(W.unboundedPreceding, 0)
    begins = F.col("before") + F.sum("size").over(inside) - F.col("size")
    wanted = F.round("target").cast("long")

    def use(turn: Column) -> Column:
        at = turn * F.col("source_size") + F.col("begins")
        return F.struct(
            moment(at / F.col("target"), F.col("w0"), F.col("w1")).alias("position"),
            F.greatest(F.lit(0), F.least(F.col("size"), F.col("wanted") - at)).cast("long").alias("words"),
        )

    turns = F.array(*[F.lit(i).cast("long") for i in range(options.get("max_repeats", MAX_REPEATS))])
    uses = F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter(F.transform(turns, use), lambda u: u["words"] > 0)).otherwise(F.array().cast("array<struct<position:double,words:bigint>>"))
    return (
        rows.join(offsets, ["key", "run"]).withColumns({"begins": begins, "wanted": wanted})
        .select("doc", "size", "source_size", "target", uses.alias("uses"))
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture takes, in training order.

    Returns doc_id, size, source_size, target, taken and position, the moment
    of its first use (null if it is not taken); sorted by position.
    """
    sizes = cut(documents_of(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["words"])
    return (
        mix(sizes, F.col("size"))
        .select("doc.doc_id", "size", "source_size", "target", taken.alias("taken"), F.get("uses", F.lit(0))["position"].alias("position"))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def in_training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: documents as often as they are taken, sorted by position.

    Documents stay whole: a use of less than half a document is left out, any
    other is the whole document.
    """
    uses = F.filter("uses", lambda u: 2 * u["words"] >= F.col("size"))
    return (
        mix(docs, word_count(F.col("text")), **options)
        .select("doc", F.explode(uses).alias("use"))
        .orderBy("use.position", "doc.doc_id").select("doc.*")
    )
