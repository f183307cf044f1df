"""Remove repeated lines, also those that differ in one word.

A line repeats another if it is equal, or if both have at least MIN_WORDS words
and changing, adding or removing one word makes them equal. Of lines that
repeat each other the earliest stays, by doc_id, then by row and by place in the
document; a line goes as soon as any earlier line is that close. Words are what
stands between single blanks.

Close lines are found by their deletion neighbourhood. A line emits a hashed
key for each of its words left out, and one for each gap where a word could be
missing; the key holds the place, the words before it and the words after it.
Lines that share a key are one edit apart, so each needs to be compared with
the earliest line of its keys only, whatever the number of lines there.

Most lines have no such neighbour. One edit leaves the first or the last half
of the words as they were, so only lines whose half occurs in another line
emit keys, and only for places outside that half.

Blank lines always stay. Null texts stay null, documents whose lines have all
gone stay with an empty text, and repeated documents lose all their lines but
the first one's. Ids only order the documents: they may be null or shared, so
lines belong to a row, not to an id. Everything is DataFrame functions; no text is compared in
Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadcam.llm.text import cut, documents_of, keyed, stored

MIN_WORDS = 5


def _word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _halves(line: Column, n: Column, min_words: int) -> Column:
    """Hashes of the first and the last half of the words, for both sizes that half of this line or of one a word shorter can have."""
    def half(side: int, size: Column) -> Column:
        return F.xxhash64(F.lit(side), size, F.call_function("substring_index", line, F.lit(" "), size * side))

    low, high = F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")
    both = F.array(half(1, low), half(-1, low))
    return F.when(n < min_words, F.array().cast("array<bigint>")).when(low == high, both).otherwise(F.concat(both, F.array(half(1, high), half(-1, high))))


def lines_of(docs: DataFrame) -> DataFrame:
    """(place, line) of every line that is not blank; place is (row, number of the line from 0)."""
    lines = docs.select("row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.trim("line") != "").select(F.struct("row", "at").alias("place"), "line")


def near_repeats(lines: DataFrame) -> DataFrame:
    """(place) of lines one edit away from an earlier one, among different lines (place, line, front, back).

    front and back say whether the line shares its first or its last half with
    another; one of them is true.
    """
    line = F.split("line", " ")
    words = (
        lines.select("place", "front", "back", F.size(line).alias("n"), F.posexplode(line).alias("i", "word"))
        .withColumns({"head": F.xxhash64("i", "word"), "tail": F.xxhash64(F.col("i") - F.col("n"), "word")})
    )
    whole = W.partitionBy("place")
    so_far = whole.orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    sums = words.select(
        "place", "front", "back", "n", "i", "head", "tail",
        F.bit_xor("head").over(so_far).alias("upto"),
        F.bit_xor("tail").over(whole).bitwiseXOR(F.bit_xor("tail").over(so_far)).alias("after"),
    )
    before = F.col("upto").bitwiseXOR(F.col("head"))
    missing = F.struct("i", before.bitwiseXOR(F.col("after")).alias("rest"))
    gap = F.struct("i", before.bitwiseXOR(F.col("after")).bitwiseXOR(F.col("tail")).alias("rest"))
    end = F.struct((F.col("i") + 1).alias("i"), F.col("upto").alias("rest"))
    keys = F.when(F.col("i") == F.col("n") - 1, F.array(missing, gap, end)).otherwise(F.array(missing, gap))
    half = F.floor((F.col("n") - 1) / 2)
    outside = (F.col("back") | (F.col("i") >= half - 1)) & (F.col("front") | (F.col("i") <= F.col("n") - half))
    variants = sums.where(outside).select("place", F.explode(keys).alias("key")).select("place", "key.i", "key.rest")
    shared = variants.groupBy("i", "rest").agg(F.min("place").alias("first"), F.count("*").alias("lines")).where("lines > 1")
    pairs = variants.join(shared, ["i", "rest"]).where(F.col("place") > F.col("first")).select("place", "first", "i")
    return (
        pairs.join(lines.select("place", "line"), "place").join(lines.select(F.col("place").alias("first"), F.col("line").alias("other")), "first")
        .where(_one_edit(line, F.split("other", " "), F.col("i"))).select("place").distinct()
    )


def _one_edit(a: Column, b: Column, i: Column) -> Column:
    """Whether two lists of words are equal but for one word at place i (from 0) in either or both."""
    after = F.greatest(F.size(a), F.size(b)) - i - 1
    def tail(x: Column) -> Column:
        return F.slice(x, F.size(x) - after + 1, after)

    return (F.abs(F.size(a) - F.size(b)) <= 1) & (F.slice(a, F.lit(1), i) == F.slice(b, F.lit(1), i)) & (tail(a) == tail(b))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, gone): the numbers of the lines that go, for each of docs (row, text) that loses any; rows are numbered in the order that counts."""
    hashed = lines_of(docs).select("place", "line", F.xxhash64("line").alias("id"), F.octet_length("line").alias("size"))
    n = _word_count(F.col("line"))
    different = stored(
        hashed.select("place", "id", "size", _halves(F.col("line"), n, min_words).alias("halves"))
        .groupBy("id", "size").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.first("halves").alias("halves"))
    )
    halves = different.select("first", F.posexplode("halves").alias("side", "half"))
    common = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    sides = (
        halves.join(common, "half", "left_semi").groupBy("first")
        .agg(F.max(F.col("side") % 2 == 0).alias("front"), F.max(F.col("side") % 2 == 1).alias("back"))
    )
    wanted = sides.groupBy("first.row").agg(F.collect_list(F.struct("first.at", "front", "back")).alias("wanted"))
    read = F.transform("wanted", lambda w: F.struct(w["at"].alias("at"), F.get("lines", w["at"]).alias("line"), w["front"].alias("front"), w["back"].alias("back")))
    close = cut(
        docs.join(wanted, "row").withColumn("lines", F.split("text", "\n"))
        .select("row", F.explode(read).alias("l")).select(F.struct("row", "l.at").alias("place"), "l.line", "l.front", "l.back")
    )
    near = near_repeats(close).select(F.col("place").alias("first"), F.lit(True).alias("near"))
    repeated = different.join(near, "first", "left").where("copies > 1 OR near").select("id", "size", F.when(F.col("near").isNull(), F.col("first")).alias("stays"))
    return (
        hashed.select("place", "id", "size").join(repeated, ["id", "size"]).where(~F.col("place").eqNullSafe(F.col("stays")))
        .groupBy("place.row").agg(F.collect_set("place.at").alias("gone"))
    )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` (all columns the documents came with), their text without repeated lines, and the lines before and after."""
    rows = keyed(docs)
    gone = repeated_lines(rows.select("row", "doc.text"), min_words)
    stay = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda i: F.get("lines", i))
    # Split after the join, which then moves each text once.
    return rows.select("row", "doc").join(gone, "row", "left").withColumn("lines", F.split("doc.text", "\n")).select(
        "doc", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(stay, "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one: doc_id, n_lines, n_removed, text."""
    return without_repeated_lines(documents_of(spark, folder)).select("doc.doc_id", "n_lines", "n_removed", "text")
