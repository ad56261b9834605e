import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import cross_polytope
from orderlens.llm.cross_polytope import nearest_neighbours
from orderlens.llm.top_k_search import exact_top_k, search_block
from orderlens.llm.url_rules import judge_urls

VECTORS = "vec_id long, embedding array<float>, vec int, rank int"


def vector_rows(n=400):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n, 24))
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, [float(np.float32(x)) for x in v], 1, None) for i, v in enumerate(vectors)]
    return rows, [
        (n, None, 1, None),
        (n + 1, [float("nan")] * 24, 1, None),
        (n + 2, [None] + [1.0] * 23, 1, None),
        (n + 3, [float("inf")] * 24, 1, None),
        (None, [1.0] * 24, 1, None),
        rows[50],
    ]


def brute_force(rows, score, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for q in np.flatnonzero(ids % 10 == 0):
        s = score(vectors, vectors[q])
        out[int(ids[q])] = [(int(ids[i]), float(s[i])) for i in np.lexsort((ids, -s)) if i != q][:k]
    return out


def by_query(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
    return out


def test_exact_search_equals_brute_force(spark):
    rows, odd = vector_rows()
    found = exact_top_k(spark.createDataFrame(rows + odd, VECTORS), F.col("vec_id") % 10 == 0, k=7)
    assert by_query(found) == brute_force(rows, lambda v, q: np.floor(64 * v) @ np.floor(64 * q), 7)
    few = exact_top_k(spark.createDataFrame(rows[:4], VECTORS), F.col("vec_id") == 0, k=7)
    assert few.count() == 3
    assert exact_top_k(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0


def test_bounds_never_drop_a_winner():
    rng = np.random.default_rng(0)
    rows = np.floor(rng.normal(size=(3000, 40)) * 9)
    q, r, score = search_block(rows[:20], rows, 5, np.arange(20))
    for i in range(20):
        exact = np.delete(rows @ rows[i], i)
        assert sorted(score[q == i])[-5:] == sorted(exact)[-5:]


def test_hashing_finds_most_neighbours(spark):
    rows, odd = vector_rows(1500)
    zero = (5000, [0.0] * 24, 1, None)
    table = spark.createDataFrame([*rows, *odd, zero], VECTORS)
    found = by_query(nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=10))
    exact = brute_force(rows, lambda v, q: v @ q, 10)
    assert found.keys() == exact.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) for q in exact]
    assert np.mean(hits) >= 9
    few = nearest_neighbours(spark.createDataFrame(rows[:6], VECTORS), F.col("vec_id") == 0, k=10)
    assert few.count() == 5
    assert nearest_neighbours(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0


def test_every_bucket_may_be_spread_over_tasks(spark, monkeypatch):
    rows, _ = vector_rows(600)
    table = spark.createDataFrame(rows, VECTORS)
    whole = nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=10).drop("score").collect()
    monkeypatch.setattr(cross_polytope, "BUCKET_ROWS", 2)
    spread = nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=10).drop("score").collect()
    assert sorted(spread) == sorted(whole)


def test_hashing_finds_neighbours_of_unequal_length(spark):
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(3000, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    one_long, some_long = np.ones(len(unit)), np.ones(len(unit))
    one_long[7] = some_long[::100] = 5
    for lengths in (one_long, some_long, rng.lognormal(0, 0.5, len(unit))):
        rows = [(i, v.tolist(), 1, None) for i, v in enumerate((unit * lengths[:, None]).astype(np.float32))]
        found = by_query(nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0))
        exact = brute_force(rows, lambda v, q: v @ q, 20)
        assert found.keys() == exact.keys()
        assert all(len(found[q]) == 20 for q in found)
        hits = [len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) for q in exact]
        assert np.mean(hits) >= 18


def test_longest_url_rule_wins(spark):
    rules = [("com/", "allow"), ("a.com/x/", "block"), ("b.a.com/x/", "allow"), ("a.com/x/", "allow"), (None, "block")]
    urls = {
        "http://A.com/x/1?q": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://b.a.com/x/#t": ("b.a.com", "/x/", "b.a.com/x/", "allow"),
        "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "://?x://y": ("", "", None, "allow"),
        "a.com/x/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).orderBy("page_id")
    assert [tuple(r)[1:] for r in judged.collect()] == list(urls.values())
    assert judge_urls(pages.limit(0), spark.createDataFrame([], "rule string, verdict string")).count() == 0
