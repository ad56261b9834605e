"""Ranked word search: the best documents for each of many queries, over postings kept in shards.

A term is a stretch of letters, digits and characters outside ASCII, with A-Z read as a-z. Scores
are whole numbers, so every run and every split of the corpus ranks alike:

* ``weight`` of a term: floor(1000 * ln((2N + 2) / (2 df + 1))), N documents with terms, df of them
  with this one
* ``length part`` m of a document: 10 + (90 * its terms * N) div (terms of all documents)
* score: the sum of weight * ((10^9 tf) div (1000 tf + 8 m)) over the query's terms
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import scratch, written
from orderlens.llm.text_batches import text_slices

QUERY_BYTES = 1 << 20  # query texts that one pass over the documents serves
SHARD_DOCS = 1 << 14
SHARD_POSTINGS = 1 << 21
PIECE_BYTES = 1 << 20  # text that is split into terms at once
SHORT = 32  # lists with under one posting in so many documents are summed up first
STRETCH = 2048  # documents that are scored between two looks at the best scores so far

# Bytes of terms stay, A-Z become a-z, and all others become spaces.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_SHARD = (
    "n_docs long, n_terms long, doc_ids array<long>, doc_terms array<long>,"
    " terms array<int>, sizes array<long>, docs array<int>, counts array<int>"
)

Postings = tuple[np.ndarray, np.ndarray]


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists from about ``PIECE_BYTES`` of it each."""
    data = text.encode().translate(_TERM_BYTES)
    low = 0
    while low < len(data):
        high = data.find(b" ", low + PIECE_BYTES)
        high = high if high >= 0 else len(data)
        yield data[low:high].split()
        low = high


def _shards(docs: DataFrame, code: dict[bytes, int]) -> DataFrame:
    """Postings of the terms in ``code``, one row per some thousand documents.

    ``n_docs`` and ``n_terms`` count all documents with terms and all their terms; documents that
    hold none of the wanted terms are counted there and left out of the lists.
    """

    def shard(n_docs: int, n_terms: int, ids: list[int], lengths: list[int], found: list[np.ndarray]):
        doc = np.repeat(np.arange(len(found)), [len(x) for x in found])
        term = np.concatenate([*found, np.empty(0, np.int64)])
        posting, tf = np.unique(term * (len(found) + 1) + doc, return_counts=True)
        term, doc = np.divmod(posting, len(found) + 1)
        terms, sizes = np.unique(term, return_counts=True)
        values = [n_docs, n_terms, ids, lengths, terms.astype(np.int32), sizes, doc.astype(np.int32), tf.astype(np.int32)]
        kinds = [pa.int64()] * 2 + [pa.list_(t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32())]
        names = ["n_docs", "n_terms", "doc_ids", "doc_terms", "terms", "sizes", "docs", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = postings = 0
        ids: list[int] = []
        lengths: list[int] = []
        found: list[np.ndarray] = []
        for part in text_slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                n, wanted = 0, []
                for terms in terms_of(text):
                    codes = np.fromiter(map(code.get, terms, repeat(-1)), np.int64, len(terms))
                    wanted.append(codes[codes >= 0])
                    n += len(terms)
                n_docs += n > 0
                n_terms += n
                hits = sum(map(len, wanted))
                if hits:
                    ids.append(doc_id)
                    lengths.append(n)
                    found.append(np.concatenate(wanted))
                    postings += hits
                if len(ids) == SHARD_DOCS or postings > SHARD_POSTINGS:
                    yield shard(n_docs, n_terms, ids, lengths, found)
                    n_docs, n_terms, postings, ids, lengths, found = 0, 0, 0, [], [], []
        if n_docs:
            yield shard(n_docs, n_terms, ids, lengths, found)

    return docs.mapInArrow(run, _SHARD)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> Postings:
    """The ``k`` highest scores, highest first, equal ones by id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_shard(lists: Iterable[Postings], doc_ids: np.ndarray, best: Postings, k: int) -> Postings:
    """Improve a query's ``best`` (ids, scores) by the documents of a shard.

    ``lists`` has one entry per query term: ascending places in ``doc_ids`` and the score that the
    term adds there. Short lists are summed term by term. The sums then act as one more list beside
    the long ones, and all are walked together in document order. Lists whose highest scores cannot
    add up to the k-th best score bring in no documents; they are only looked up for documents from
    other lists, as long as those can still get among the best.
    """
    n = len(doc_ids)
    sums = np.zeros(n, np.int64)
    walked: list[Postings] = []
    for docs, scores in lists:
        if len(docs) * SHORT < n:
            sums[docs] += scores
        else:
            walked.append((docs, scores))
    touched = np.flatnonzero(sums)
    walked.append((touched, sums[touched]))
    walked.sort(key=lambda x: x[1].max(initial=0))
    reach = np.cumsum([x[1].max(initial=0) for x in walked])  # most that a list and those before it add

    for low in range(0, n, STRETCH):
        least = max(int(best[1][k - 1]) if len(best[1]) >= k else 0, 1)
        idle = int(np.searchsorted(reach, least))
        if idle == len(walked):
            break
        total = np.zeros(min(STRETCH, n - low), np.int64)
        for docs, scores in walked[idle:]:
            a, b = np.searchsorted(docs, (low, low + STRETCH))
            total[docs[a:b] - low] += scores[a:b]
        doc = np.flatnonzero(total)
        for i in reversed(range(idle)):
            doc = doc[total[doc] + reach[i] >= least]
            docs, scores = walked[i]
            at = np.minimum(np.searchsorted(docs, doc + low), len(docs) - 1)
            if len(docs):
                total[doc] += np.where(docs[at] == doc + low, scores[at], 0)
        doc = doc[total[doc] >= least]
        if len(doc):
            ids, scores = (np.concatenate(x) for x in zip(best, (doc_ids[doc + low], total[doc])))
            best = best_of(ids, scores, k)
    return best


def _search(shards: DataFrame, queries: list[tuple[object, list[int]]], n_codes: int, k: int) -> DataFrame:
    """Each task's best documents per query: ``query`` (its place in the list), ``doc_id``, ``score``."""
    n_docs, n_terms = (x or 0 for x in shards.select(F.sum("n_docs"), F.sum("n_terms")).first())
    pairs = shards.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms")
    weight = np.zeros(n_codes, np.int64)
    for term, df in pairs.agg(F.sum("t.sizes")).collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        best = [nothing] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, doc_terms, terms, sizes, docs, counts = (
                    batch.column(c)[row].values.to_numpy()
                    for c in ("doc_ids", "doc_terms", "terms", "sizes", "docs", "counts")
                )
                tf, m = counts.astype(np.int64), 10 + 90 * doc_terms * n_docs // n_terms
                scores = np.repeat(weight[terms], sizes) * (10**9 * tf // (1000 * tf + 8 * m[docs]))
                end = np.cumsum(sizes)
                lists = {t: (docs[b - s : b], scores[b - s : b]) for t, s, b in zip(terms.tolist(), sizes, end)}
                for q, (_, codes) in enumerate(queries):
                    best[q] = search_shard([lists[c] for c in codes if c in lists], doc_ids, best[q], k)
        place = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([*x, nothing[0]]) for x in (zip(*best) if best else [(), ()]))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (place, ids, scores))), ["query", "doc_id", "score"])

    return shards.mapInArrow(run, "query long, doc_id long, score long")


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Queries and their terms, in blocks of about ``QUERY_BYTES`` of text."""
    block: list[tuple[object, set[bytes]]] = []
    size = 0
    for query_id, texts in queries.toLocalIterator():
        block.append((query_id, {t for text in texts for terms in terms_of(text) for t in terms}))
        size += sum(map(len, texts))
        if size >= QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rank all documents for each query and return its ``k`` best with a score above 0.

    Returns ``item_id, rank`` (from 1), ``doc_id, score``; equal scores rank by ascending id. A query
    that matches fewer documents has fewer rows, one without terms (null, empty) none.

    Queries are served in blocks of bounded size. For each block, every task indexes its documents
    by the block's terms, the driver adds up one count per term, and a second pass searches each
    shard on its own; only each task's ``k`` best per query are shuffled. The index is written
    between the passes, so a lost executor costs one task's share. A very long text is split into
    terms piece by piece.

    Null texts have no terms. Documents without an id take no part, nor do queries without one. Each
    of several documents with the same id is ranked; queries with the same id count as one that has
    all their terms. Other columns are not read, whatever their names.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    rows = rows.where("doc_id is not null and text is not null")
    asked = queries.select(queries[query_id_col].alias("item_id"), queries[query_text_col].alias("text"))
    kind = asked.schema["item_id"].dataType
    asked = asked.where("item_id is not null").groupBy("item_id").agg(F.collect_set("text"))

    found = [spark.createDataFrame([], "query long, doc_id long, score long").withColumn("item_id", F.lit(None).cast(kind))]
    for block in _query_blocks(asked):
        code = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in block))))}
        coded = [(query_id, sorted(code[t] for t in terms)) for query_id, terms in block]
        names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(coded)], ["query", "item_id"])
        names = names.withColumn("item_id", F.col("item_id").cast(kind))
        with scratch(spark) as write:
            best = written(_search(write(_shards(rows, code), "postings"), coded, len(code), k), "found-documents")
        found.append(best.join(F.broadcast(names), "query").select(found[0].columns))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
