import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import ranked_search
from orderlens.llm.ranked_search import best_of, rank_documents, search_shard
from tests.llm.rows import documents, odd_texts, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(texts, queries, k):
    """All scores by their definition, document by document."""
    split = [Counter(terms(t)) for t in texts]
    n_docs, n_terms = sum(1 for s in split if s), sum(s.total() for s in split)
    df = Counter(t for s in split for t in s)
    for query, text in enumerate(queries):
        scored = []
        for doc, s in enumerate(split):
            m = 10 + 90 * s.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * s[t] // (1000 * s[t] + 8 * m))
                for t in set(terms(text)) & s.keys()
            )
            scored.append((-score, doc))
        yield from ((query, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k]) if s < 0)


@pytest.mark.parametrize("shard_docs", [7, ranked_search.SHARD_DOCS])
def test_ranking_equals_its_definition(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(ranked_search, "PIECE_BYTES", 64)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 600)
    rng = random.Random(3)
    texts = odd_texts() + [prose(rng, rng.randint(1, 60)) for _ in range(150)] + ["Ta ro", "tA-RO"] * 8
    queries = [None, "", "?!", "ta TA ro", "nothing like it", *(prose(rng, 12) for _ in range(30)), texts[7], "só ß1"]
    found = rank_documents(documents(spark, texts), documents(spark, queries), 10, query_id_col="doc_id")
    assert sorted(map(tuple, found.collect())) == sorted(ranking(texts, queries, 10))
    assert rank_documents(documents(spark, []), documents(spark, queries), query_id_col="doc_id").count() == 0
    assert rank_documents(documents(spark, texts), documents(spark, []), query_id_col="doc_id").count() == 0


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "ta"), (1, "ta"), (1, "ta"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame([("a", "ta"), ("a", "ta"), ("a", "ro"), (None, "ta")], "item_id string, text string")
    assert [r[:3] for r in rank_documents(docs, queries).collect()] == [("a", 1, 1), ("a", 2, 1)]


def test_skipping_long_lists_loses_no_document(monkeypatch):
    """Shards in which most lists stay idle once good documents are known."""
    monkeypatch.setattr(ranked_search, "STRETCH", 50)
    rng = np.random.default_rng(5)
    ids, nothing = rng.permutation(3000), np.empty(0, np.int64)
    for _ in range(60):
        total, lists = np.zeros(3000, np.int64), []
        for share in (0.9, 0.5, 0.2, 0.04, 0.01, 0.001, 0):
            docs = np.flatnonzero(rng.random(3000) < share)
            scores = rng.integers(0, rng.integers(2, 40), len(docs))
            total[docs] += scores
            lists.append((docs, scores))
        best = nothing, nothing
        for part in (slice(0, 1500), slice(1500, 3000)):
            inside = [(d[(d >= part.start) & (d < part.stop)] - part.start, s[(d >= part.start) & (d < part.stop)]) for d, s in lists]
            best = search_shard(inside, ids[part], best, 10)
        expected = best_of(ids[total > 0], total[total > 0], 10)
        assert [x.tolist() for x in best] == [x.tolist() for x in expected]
