"""URL rules and nearest neighbours against brute force."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from callscribe.llm import nearest, url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("Blog.example.net", "/en/x", "block")]


def judged(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0].lower() or host.endswith("." + r[0].lower())) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_urls_are_judged_by_the_longest_rule(spark):
    pick = random.Random(1)
    urls = [None, "", "x", "http://a.net", "HTTP://A.NeT/", "http://net/x", "http://myexample.com/de/", "a://b.org?x/fr/", "x:///net/", "http://é.net/ü", "http://a..net/"]
    urls += [f"http://{pick.choice(['', 'a.', 'blog.', 'x-y.'])}{pick.choice(['example.', 'b.'])}{pick.choice(['net', 'org', 'com'])}/{pick.choice(['en/x', 'de', 'fr'])}/{k}" for k in range(400)]
    urls += ["http://hot.net/en/1"] * 300
    pages = spark.createDataFrame([(k, u, "clash", "clash") for k, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {k: judged(u) for k, u in enumerate(urls)}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def exact(ids, x, query, k):
    score = (x * x[query]).sum(axis=1)
    score[ids == ids[query]] = -np.inf
    return [int(i) for i in ids[np.lexsort((ids, -score))[:k]]]


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(200, 6)), np.tile(rng.normal(size=6), (60, 1)), rng.normal(size=(20, 6)) * 50])
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(x)]
    odd = [(900, None), (920, [0.0] * 6), (940, [float("nan")] * 6), (960, [float("inf")] + [1.0] * 5), (980, [None] + [1.0] * 5), (None, [1.0] * 6), (0, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 7).orderBy("query_id", "rank").collect()
    for query in range(0, len(x), 20):
        assert [r.vec_id for r in found if r.query_id == query] == exact(np.arange(len(x)), x, query, 7)
    assert {r.query_id for r in found} == set(range(0, len(x), 20))
    assert nearest.nearest_neighbours(vectors.limit(0), vectors, 7).count() == 0


def test_hashed_search_finds_nine_in_ten(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(9000, 32)) + 1.2 * rng.normal(size=(12, 32))[rng.integers(0, 12, 9000)]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True) * 1.5).astype(np.float32).astype(float)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    found: dict = {}
    for r in nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(found[q] & set(exact(np.arange(len(x)), x, q, 10))) for q in range(0, len(x), 100)]
    assert np.mean(hits) >= 9


def test_queries_look_at_a_falling_share_of_cells():
    x = np.random.default_rng(4).normal(size=(50, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    shares = []
    for cells in (1, 2, 8, 32):
        count = round(nearest.PROBES * cells**nearest.PROBE_GROWTH)
        axes, parts = nearest.nearest_cells(x, 0, cells, count)
        assert axes.shape == parts.shape == (50, count) and parts.max() < cells
        assert all(len(set(zip(a, p, strict=True))) == count for a, p in zip(axes.tolist(), parts.tolist(), strict=True))
        shares.append(count / (128 * cells))
    assert shares == sorted(shares, reverse=True)


def test_a_query_far_from_all_vectors_gets_its_neighbours(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([-np.ones((1, 32)), np.ones((2999, 32)) + 0.001 * rng.normal(size=(2999, 32))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(vectors, vectors.where("vec_id < 2"), 20).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 0] == exact(np.arange(len(x)), x, 0, 20)
    assert len(found) == 40
