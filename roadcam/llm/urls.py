"""Block or allow URLs, by hand-written rules and by rules mined from labelled URLs.

A hand-written rule names a host and the beginning of a path. It fits that host
and all its subdomains; of several that fit, the longest decides. URLs that no
such rule fits are judged by association rules: FP-growth finds combinations
of URL words that labelled URLs share, and a combination whose URLs are
nearly all blocked becomes a rule. Rules that only narrow another one without
being surer are dropped. The rest stand in an inverted index from word to
rule, and a URL is blocked if it holds all words of a rule.

The number of mined rules has a bound that does not depend on the data volume:
each labelled URL takes part with its WORDS most telling words, so it supports
at most 2**WORDS combinations, and a rule needs MIN_SUPPORT of all URLs.

Everything is DataFrame functions and Spark's own FP-growth. Null URLs and
those without ``://`` have neither host nor path; no rule fits them and they are
allowed. Repeated URLs get the same verdict. Without labelled URLs nothing is
mined. Long URLs are read whole. All columns that pages came with are
in ``page``, so their names cannot clash.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcam.llm.text import cut

#: Share of the labelled URLs, and the least number of them, that a mined rule needs.
MIN_SUPPORT, MIN_URLS = 0.002, 3
#: Share of blocked ones among the labelled URLs that a mined rule fits.
MIN_CONFIDENCE = 0.8
#: Words of a labelled URL that can be part of a rule.
WORDS = 8
BLOCKED = "=blocked"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_words(url: Column) -> Column:
    """Different words of host and path, each marked with where it stands; numbers are left out."""
    def of(text: Column, mark: str) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1), lambda w: F.concat(F.lit(mark), w))

    return F.array_distinct(F.concat(of(host(url), "host "), of(path(url), "path ")))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest of a short list of rules (host, path, verdict) that fits, or null."""
    def fits(name: str, start: str) -> Column:
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(start)

    longest = sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0])))
    found = [F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in longest]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(words, confidence, support) of combinations that mark a URL as blocked, from (url, blocked)."""
    spark = labelled.sparkSession
    known = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull()).select(url_words(F.col("url")).alias("words"), F.col("blocked").cast("boolean"))
    urls, blocked = known.agg(F.count("*"), F.coalesce(F.count_if("blocked"), F.lit(0))).first()
    if not blocked:
        return spark.createDataFrame([], "words array<string>, confidence double, support double")
    support = max(min_support, MIN_URLS / urls)
    # Only frequent words that blocked URLs have more often than others can make a rule surer.
    telling = (
        known.select("blocked", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.count_if("blocked").alias("bad"))
        .where((F.col("n") >= support * urls) & (F.col("bad") * urls > F.col("n") * blocked))
        .orderBy(((F.col("bad") - F.col("n") * (blocked / urls)) / F.sqrt("n")).desc(), "word")
    )
    words = [r["word"] for r in telling.select("word").collect()]
    strongest = F.slice(F.array_intersect(F.array(*map(F.lit, words)).cast("array<string>"), F.col("words")), 1, WORDS)
    baskets = known.select(F.concat(strongest, F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    rules = cut(
        found.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
        .select(F.array_sort("antecedent").alias("words"), "confidence", "support")
    )
    n = F.size("words")
    parts = F.when(n > 1, F.transform(
        F.sequence(F.lit(1), F.pow(F.lit(2), n).cast("int") - 2),
        lambda mask: F.filter("words", lambda w, i: F.call_function("shiftright", mask, i) % 2 == 1),
    ))
    wider = rules.select(F.col("words").alias("part"), F.col("confidence").alias("surer"))
    needless = (
        rules.select("words", "confidence", F.explode(parts).alias("part")).join(wider, "part")
        .where(F.col("surer") >= F.col("confidence")).select("words").distinct()
    )
    return rules.join(needless, "words", "left_anti")


def rules_that_fit(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(id, mined) for each of urls (id, url) that holds all words of a rule: the surest rule's words."""
    index = rules.select(F.explode("words").alias("word"), "words", F.struct("confidence", "support", "words").alias("rule"))
    return (
        urls.select("id", F.explode(url_words(F.col("url"))).alias("word")).join(index, "word")
        .groupBy("id", "rule").agg(F.count("*").alias("found")).where(F.col("found") == F.size("rule.words"))
        .groupBy("id").agg(F.max("rule").alias("rule")).select("id", F.col("rule.words").alias("mined"))
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page`` (all columns the pages came with), host, path, rule, mined (words of the mined rule that fits) and verdict.

    pages has a column ``url``; labelled is (url, blocked); rules are (host, path,
    "allow" or "block"), a short list that becomes part of the query itself.
    """
    parts = pages.select(F.struct("*").alias("page"), F.md5(F.col("url").cast("binary")).alias("id"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = parts.withColumn("given", fitting_rule(F.col("host"), F.col("path"), rules))
    open_ = judged.where(F.col("given").isNull() & (F.col("host") != "")).select("id", "page.url").distinct()
    return judged.join(rules_that_fit(open_, mine_rules(labelled)), "id", "left").select(
        "page", "host", "path", F.col("given.rule").alias("rule"), F.when(F.col("given").isNull(), F.col("mined")).alias("mined"),
        F.coalesce("given.verdict", F.when(F.col("mined").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"),
    )
