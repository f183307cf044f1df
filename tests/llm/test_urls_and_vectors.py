"""URL rules, whitening and hard negatives against brute force, on small rows made up for the test, odd ones among them."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadcam.llm import negatives, urls, whitening

RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/es/", "block")]
NAN, INF = float("nan"), float("inf")
VECTORS = "vec_id long, embedding array<double>, label int, row string, vector string, id string"


def judge(spark, addresses, labelled=()):
    pages = spark.createDataFrame([(i, u, "clash", "clash", "clash") for i, u in enumerate(addresses)], "page_id long, url string, host string, id string, words string")
    found = urls.judge_urls(pages, spark.createDataFrame(list(labelled), "url string, blocked boolean"), RULES).collect()
    assert len(found) == len(addresses)
    return {r["page"]["page_id"]: r for r in found}


def test_hosts_paths_and_given_rules(spark):
    cases = [
        ("https://WWW.Shop.com/en/1?x=/es/", "www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        ("http://a.shop.com/en/", "a.shop.com", "/en/", "shop.com/en/", "block"),
        ("http://myshop.com/en/", "myshop.com", "/en/", "com/", "allow"),
        ("http://a.net/es/1#top", "a.net", "/es/1", "net/es/", "block"),
        ("http://a.net/ES/", "a.net", "/ES/", None, "allow"),
        ("http://a.com?q=://b.net/es/", "a.com", "", None, "allow"),
        ("http://É.net/es/\nx", "É.net", "/es/\nx", "net/es/", "block"),
        ("a.net/es/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("x://" + "a" * 100_000 + ".net/es/" + "b/" * 50_000, "a" * 100_000 + ".net", "/es/" + "b/" * 50_000, "net/es/", "block"),
    ]
    found = judge(spark, [c[0] for c in cases])
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, rule, verdict)
    assert judge(spark, []) == {}


def test_mined_rules_equal_all_frequent_combinations(spark):
    draw = random.Random(4)
    words = ["win", "bet", "news", "blog", "shop"]
    labelled = []
    for _ in range(300):
        own = sorted(draw.sample(words, draw.randrange(1, 5)))
        labelled.append((f"http://{'-'.join(own)}.org/", {"win", "bet"} <= set(own) or own == ["shop"]))
    rows = [(frozenset(f"host {w}" for w in u[7:-5].split("-")) | {"host org"}, b) for u, b in labelled]
    sure = {}
    for size in range(1, 7):
        for some in itertools.combinations([f"host {w}" for w in [*words, "org"]], size):
            fits = [b for own, b in rows if set(some) <= own]
            if sum(fits) >= 3 and sum(fits) / len(fits) >= 0.8 and not any(set(r) < set(some) and c >= sum(fits) / len(fits) for r, c in sure.items()):
                sure[some] = sum(fits) / len(fits)
    found = urls.mine_rules(spark.createDataFrame([*labelled, (None, True), ("http://win.org", None)], "url string, blocked boolean"))
    assert {tuple(r["words"]): pytest.approx(r["confidence"]) for r in found.collect()} == {tuple(sorted(r)): c for r, c in sure.items()}
    verdicts = judge(spark, ["http://bet.win.org/", "http://win.org/bet/", "http://bet.news.org/", "http://bet.win.org/"], labelled)
    assert [verdicts[i]["verdict"] for i in range(4)] == ["block", "allow", "allow", "block"]
    assert verdicts[0]["mined"] == ["host bet", "host win"]


def odd_vectors(n, size, seed):
    draw = np.random.default_rng(seed)
    x = draw.normal(0, 0.3, (n, size))
    x[5:15] = x[4 % n]
    rows = [(i, v.tolist(), int(draw.integers(3)), "clash", "clash", "clash") for i, v in enumerate(x)]
    bad = [None, [], [None] * size, [NAN] + [0.0] * (size - 1), [INF] + [0.0] * (size - 1), [0.5] * (size + 1)]
    return rows, [(1000 + 50 * i, v, 1, None, None, None) for i, v in enumerate(bad)]


@pytest.mark.parametrize(("n", "size"), [(80, 6), (4, 6), (1, 3)])
def test_whitening_equals_eigenvectors_of_the_covariance(spark, n, size):
    rows, bad = odd_vectors(n, size, 1)
    good = np.floor(64 * np.array([r[1] for r in rows]))
    found, model = whitening.whiten(spark.createDataFrame(rows + bad[:-1 if n == 1 else None], VECTORS), components=4)
    found = sorted(found.collect(), key=lambda r: r["row"]["vec_id"])
    assert [r["row"]["vec_id"] for r in found] == [r[0] for r in rows]
    centred = good - good.mean(axis=0)
    assert [r["deviation"] for r in found] == ((n * good - good.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for k in range(min(4, size)):
        e = values[-1 - k]
        got = [r["whitened"][k] for r in found]
        if e < 1e-9:
            assert got == [None] * n
        else:
            want = centred @ vectors[:, -1 - k] / math.sqrt(e)
            assert np.allclose(got, want) or np.allclose(got, -want)
            assert model.explained[k] == pytest.approx(e / values.sum())
    assert model.identity_error < 1e-9


def test_whitening_of_nothing_and_of_huge_numbers(spark):
    found, model = whitening.whiten(spark.createDataFrame([(1, None, 1, "", "", "")], VECTORS))
    assert model is None and found.count() == 0
    found, model = whitening.whiten(spark.createDataFrame([(i, [i * 1e15, 1.0], 1, "", "", "") for i in range(3)], VECTORS))
    assert model.explained[0] == pytest.approx(1) and {r["whitened"][1] for r in found.collect()} == {None}


def test_equal_eigenvalues_are_counted_as_often_as_they_occur():
    poly = [0, -50, 45, -12, 1]  # x (x - 2) (x - 5)**2
    assert [r >> whitening.FRACTION for r in whitening.largest_roots(poly, 12, 4)] == [5, 5, 2, 0]
    vectors = whitening.eigenvectors(np.diag([5.0, 2.0, 5.0]), np.array([5.0, 5.0, 2.0]))
    assert np.allclose(vectors @ vectors.T, np.eye(3))


def test_curve_visits_neighbours_one_after_the_other():
    for size, bits in [(2, 3), (3, 2), (4, 2)]:
        cells = np.array(list(itertools.product(range(1 << bits), repeat=size)))
        order = sorted(range(len(cells)), key=[k.tobytes() for k in negatives.hilbert_key(cells, bits)].__getitem__)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_bounds_enclose_all_scores():
    draw = np.random.default_rng(3)
    rows, anchors = draw.integers(-50, 50, (40, 5)).astype(float), draw.integers(-50, 50, (7, 5)).astype(float)
    least, greatest = negatives.score_bounds(anchors, rows.min(axis=0, keepdims=True), rows.max(axis=0, keepdims=True))
    assert (least <= anchors @ rows.T).all() and (greatest >= anchors @ rows.T).all()


@pytest.mark.parametrize("block", [negatives.BLOCK, 16])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    rows, bad = odd_vectors(200, 4, 7)
    df = spark.createDataFrame([*rows, *bad, (60, None, 1, "", "", ""), (70, [0.1] * 4, None, "", "", "")], VECTORS)
    found = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0)
    x, label = np.floor(256 * np.array([r[1] for r in rows])).astype(int), [r[2] for r in rows]
    want = set()
    for a in range(0, 200, 10):
        score = (x @ x[a]).tolist()
        order = sorted(range(200), key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a] and i != a][:5]:
            inside = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(inside[:3], 1)}
    assert len(want) > 50 and sorted(map(tuple, found.collect())) == sorted(want)
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
