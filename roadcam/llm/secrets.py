"""Secrets in documents, with false positives removed by a random forest.

Every run of at least 16 letters, digits and signs is a candidate, and so is every
value, however short, that follows a name and = or a colon. Most candidates are identifiers, checksums or numbers, not secrets.
A random forest tells them apart by what findings labelled by people have in
common: the length of the candidate, how often it changes between letters,
digits and signs, how varied it is, how much of it is made of dictionary words,
the path it was found at, and the words around it.

The dictionary is the corpus itself: short words that occur in at least
DICTIONARY_ROWS documents. Words and paths enter the forest as hashed features.

Null texts have no candidates; null paths and missing neighbours are empty
words. A candidate that stands in a document twice is two findings. Without
labelled findings of both kinds there is nothing to learn and every candidate
scores 0.5.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcam.llm.text import cut

SIGNS = r"[A-Za-z0-9+/=_\-]"
#: The same without =, which may only fill up the end of a run.
BODY = r"[A-Za-z0-9+/_\-]"
LONG = rf"(?:{BODY}{{16}}|{BODY}{{15}}=|{BODY}{{14}}==)"
#: The empty place before each long run; runs of signs alone, such as ruled lines, are none, nor is the name in name=value.
BEFORE_RUN = rf"(?<!{BODY})(?={LONG})(?={BODY}*[A-Za-z0-9])(?:(?<==)|(?!{BODY}++=+[\"']?{BODY}))"
#: The empty place before each value with a name that is not a long run by itself.
BEFORE_VALUE = (
    rf"(?=[A-Za-z0-9+/_\-])(?<=[=:][\"'\s]{{0,3}})(?!{LONG})"
    rf"(?<=(?<!{SIGNS})[A-Za-z][A-Za-z0-9_\-]{{0,40}}[\"']?\s{{0,2}}[=:][\"'\s]{{0,3}})"
)
#: Characters before and after a candidate in which its neighbouring words are looked for.
AROUND = 100
DICTIONARY_ROWS = 20
#: The forest is fitted on this many labelled findings at most, drawn by a hash of the finding.
MAX_LABELLED = 20_000
NUMBERS = ["length", "changes", "variety", "digits", "upper", "in_words"]
WORDS = ["before", "name", "after", "path"]


def _plain(word: Column) -> Column:
    return F.regexp_replace(F.lower(F.coalesce(word, F.lit(""))), r"[^\p{L}]+", "")


def candidates(docs: DataFrame, text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``doc`` (the other columns), candidate, path, and the words around it: name, before, after."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    starts = F.explode(F.array(*[F.split(F.concat(F.lit(" "), text), place) for place in (BEFORE_RUN, BEFORE_VALUE)]))
    parts = docs.select(rest.alias("doc"), F.coalesce(path, F.lit("")).alias("path"), starts.alias("parts"))
    pairs = F.arrays_zip(F.slice("parts", F.lit(1), F.size("parts") - 1).alias("left"), F.slice("parts", F.lit(2), F.size("parts") - 1).alias("right"))
    found = parts.where(F.size("parts") > 1).select("doc", "path", F.explode(pairs).alias("at"))
    words = F.filter(F.transform(F.split(F.substring("at.left", -AROUND, AROUND), r"\s+"), _plain), lambda w: w != "")
    return found.select(
        "doc", "path", F.regexp_extract("at.right", f"^{SIGNS}+", 0).alias("candidate"), F.reverse(words).alias("words"),
        F.regexp_extract(F.substring("at.right", 1, 4 * AROUND), rf"^{SIGNS}+\S*\s+(\S+)", 1).alias("next"),
    ).select("doc", "path", "candidate", *[F.coalesce(F.get("words", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(("name", "before"))], _plain(F.col("next")).alias("after"))


def dictionary(docs: DataFrame, text: str = "text", rows: int = DICTIONARY_ROWS) -> DataFrame:
    """(word) of three to twelve letters that stand in at least this many documents."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?<![\p{L}0-9])[a-z]{3,12}(?![\p{L}0-9])"), F.lit(0)))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("rows")).where(F.col("rows") >= rows).select("word")


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the numbers that describe each candidate; words is the dictionary."""
    token = F.col("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    runs = F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))
    different = found.select("candidate").distinct()
    covered = (
        different.select("candidate", F.explode(runs).alias("word")).join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    )
    return found.join(covered, "candidate", "left").withColumns({
        "length": F.length(token).cast("double"),
        "changes": F.length(kinds) / F.length(token),
        "variety": F.size(F.array_distinct(F.split(token, ""))) / F.length(token),
        "digits": F.length(F.regexp_replace(token, "[^0-9]", "")) / F.length(token),
        "upper": F.length(F.regexp_replace(token, "[^A-Z]", "")) / F.length(token),
        "in_words": F.coalesce("covered", F.lit(0)) / F.length(token),
    }).drop("covered")


def fit(labelled: DataFrame, words: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 40, depth: int = 8) -> PipelineModel | None:
    """A forest from labelled findings: candidate, path, name, before, after and secret (0 or 1; null rows are left out)."""
    chosen = labelled.where("secret IS NOT NULL").orderBy(F.xxhash64("candidate", "name", "before", "after"), "candidate").limit(max_labelled)
    examples = cut(described(cut(chosen), words).withColumn("label", F.col("secret").cast("double")))
    if examples.select("label").distinct().count() < 2:
        return None
    steps = [
        FeatureHasher(inputCols=NUMBERS + WORDS, outputCol="features", numFeatures=512),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="0.3"),
    ]
    return Pipeline(stages=steps).fit(examples)


def find_secrets(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5, text: str = "text", path: str = "source") -> DataFrame:
    """Every candidate of the documents: doc, candidate, name, score (0 to 1) and secret (score above the threshold)."""
    words = cut(dictionary(docs, text))
    model = fit(labelled, words)
    found = described(candidates(docs, text, path), words)
    scored = found.withColumn("score", F.lit(0.5)) if model is None else model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc", "candidate", "name", "score", (F.col("score") > threshold).alias("secret"))
