"""URL filtering and both vector searches."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderlake.llm import collision_search, pivot_search, url_filter
from orderlake.llm.url_filter import ALLOW, BLOCK, Rule

RULES = [Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW)]
PAGES = "page_id long, url string, host string"


def judged(spark, urls: list[str | None]):
    pages = spark.createDataFrame([(i, u, "unrelated") for i, u in enumerate(urls)], PAGES)
    return url_filter.filter_urls(pages, RULES).orderBy("page_id").collect()


def test_hosts_paths_and_rules(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/b#c": ("www.example.net", "/en/a", "example.net/en/", ALLOW),
        "http://example.net/EN/a": ("example.net", "/EN/a", "net/", BLOCK),
        "ftp://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://a.net": ("a.net", "", None, None),
        "http://a.net?q=/": ("a.net", "", None, None),
        "http://É.net#/x": ("É.net", "", None, None),
        "a://b://c/d": ("b:", "//c/d", None, None),
        "x\ny://z.net/\n": ("z.net", "/\n", "net/", BLOCK),
        "no scheme/net/": ("", "", None, None),
        "://": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    for row, (host, path, rule, verdict) in zip(judged(spark, list(cases)), cases.values()):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or (verdict is None and row.verdict in (ALLOW, BLOCK))


def test_classifier_learns_from_labelled_urls(spark):
    host = lambda i: ("casino-bonus" if i % 2 else "city-library") + f"{i}.org"
    path = lambda i: f"/{'win' if i % 2 else 'books'}/{i}"
    labelled = spark.createDataFrame([(host(i), path(i), i % 2) for i in range(100)], "host string, path string, blocked int")
    new = spark.createDataFrame([(i, host(i), path(i)) for i in range(100, 160)], "page_id long, host string, path string")
    found = url_filter.classify_urls(new, labelled).collect()
    assert all((r.learned_verdict == BLOCK) == bool(r.page_id % 2) for r in found)


def test_urls_without_examples_are_allowed(spark):
    assert [r.verdict for r in judged(spark, ["http://a.org/", None])] == [ALLOW, ALLOW]
    assert judged(spark, []) == []


def test_undecided_urls_are_not_judged_by_the_rules(spark):
    rules = [Rule("example.com", "/de/", BLOCK), Rule("org", "/fr/", ALLOW)]
    urls = [f"http://{name}.example.com/{lang}/{i}" for i in range(20) for name in ("village-school", "grand-casino") for lang in ("de", "fr")]
    pages = spark.createDataFrame(list(enumerate([*urls, *(f"http://a.org/fr/{i}" for i in range(20))])), "page_id long, url string")
    for row in url_filter.filter_urls(pages, rules).collect():
        if row.rule is None:
            assert row.verdict == (BLOCK if "casino" in row.host else ALLOW), row


def test_urls_are_judged_in_a_session_that_has_observed_a_query(spark):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get["rows"] == 3
    assert [r.verdict for r in judged(spark, ["http://village-school.example.org/en/1"])] == [ALLOW]


def test_one_frequent_url_does_not_decide_the_others(spark):
    found = judged(spark, ["http://busy.net/a"] * 50 + ["http://village-school.example.org/en/1"])
    assert [r.verdict for r in found] == [BLOCK] * 50 + [ALLOW]


VECTORS = "vec_id long, embedding array<float>, score int"
ODD_VECTORS = [None, [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [0.0] * 8, [1.0, 2.0]]


def vector_table(spark, count: int):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((10, 8))
    points = (centres[draw.integers(0, 10, count)] + 0.3 * draw.standard_normal((count, 8))).astype(np.float32)
    points[count // 2 : count // 2 + 40] = points[0]  # many copies of a query
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(100 * (1000 + i), v, 0) for i, v in enumerate(ODD_VECTORS)]
    return points.astype(float), spark.createDataFrame(rows, VECTORS)


def test_nearest_vectors(spark):
    points, table = vector_table(spark, 1500)
    found: dict[int, list] = {}
    for r in collision_search.nearest_neighbours(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 1500, 100))  # the vector of two components has no partner
    hits = 0
    for query, rows in found.items():
        assert [r for r, _, _ in rows] == list(range(1, 11))
        distances = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        assert all(s == distances[v] for _, v, s in rows)
        distances[query] = np.inf
        hits += len(set(np.argsort(distances, kind="stable")[:10]) & {v for _, v, _ in rows})
    assert hits >= 0.9 * 10 * len(found)


def test_highest_products_are_exact(spark):
    points, table = vector_table(spark, 1200)
    whole = np.floor(256 * points).astype(np.int64)
    whole = np.vstack([whole, np.zeros((1, 8), np.int64)])
    ids = np.append(np.arange(1200), 100 * 1004)  # a zero vector takes part
    found: dict[int, list] = {}
    for r in pivot_search.highest_products(table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for i in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        assert found.pop(ids[i]) == [(ids[j], scores[j]) for j in best]
    assert not found


@pytest.mark.parametrize("rows_per_block", [7, 100])
def test_highest_products_in_many_annuli(spark, rows_per_block):
    points, table = vector_table(spark, 600)
    order = lambda found: [tuple(r) for r in found.orderBy("query_id", "rank").collect()]
    cut = pivot_search.highest_products(table, pivots=4, rows_per_block=rows_per_block, sampled=50)
    assert order(cut) == order(pivot_search.highest_products(table))


def test_far_annuli_are_not_searched(spark):
    draw = np.random.default_rng(5)
    corners = 1000 * np.eye(4, dtype=np.int64)
    points = np.repeat(corners, 50, axis=0) + draw.integers(-9, 10, (200, 4))
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<long>")
    blocks, annuli, first = pivot_search.cut_by_pivot(rows, rows.toPandas(), pivots=4, rows_per_block=25)
    assert blocks.count() == 200 and blocks.agg(F.max("block")).first()[0] < first[-1]
    reached = annuli.reached(points, np.sort(points @ points.T, axis=1)[:, -6])
    assert 0 < reached.sum(axis=1).max() <= len(annuli.pivot) / 2


def test_repeated_rows_are_one_vector(spark):
    rows = spark.createDataFrame([(i % 4, [float(i % 4 + 1), 1.0], 0) for i in range(12)] + [(None, [1.0, 1.0], 0)], VECTORS)
    assert sorted(r.vec_id for r in collision_search.nearest_neighbours(rows).collect()) == [1, 2, 3]
    assert [r.vec_id for r in pivot_search.highest_products(rows).orderBy("rank").collect()] == [3, 2, 1]


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [2.0, 0.0], 0), (100, [0.0, 3.0], 0)], VECTORS)
    assert collision_search.nearest_neighbours(rows).count() == 4
    assert pivot_search.highest_products(rows).count() == 4
    assert collision_search.nearest_neighbours(rows.limit(0)).count() == 0
    assert pivot_search.highest_products(rows.limit(0)).count() == 0
