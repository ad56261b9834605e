"""Choosing good documents by importance resampling over hashed n-gram models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import labelled_sample
from orderlens.llm.rolling_hash import RollingHash, mixed
from orderlens.llm.storage import written
from orderlens.llm.text_batches import bytes_of, text_slices
from orderlens.llm.token_runs import WORD, counter, token_runs

BUCKETS = 1 << 15
SCAN_BYTES = 1 << 20

_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0") : ord("9") + 1] = True


def hashed_ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the one- to three-token n-grams of each text, and the text of each n-gram.

    Punctuation counts as it stands. A word counts by its form: capitals, digits, rough length, and
    whether it repeats the word before it. Form tells prose from lists, symbols and loops in any
    language and topic, and a passage that a corpus holds thousands of times looks like other prose.
    """
    runs = token_runs(data, bounds)
    token = RollingHash(data).of(runs.start, runs.end)
    word = np.flatnonzero(runs.kind == WORD)
    start, end = runs.start[word], runs.end[word]
    upper, digit = counter(_UPPER[data]), counter(_DIGIT[data])
    capitals = upper[end] - upper[start]
    case = np.where(capitals > 1, 2, capitals)
    repeats = np.zeros(len(word), bool)
    repeats[1:] = (token[word][1:] == token[word][:-1]) & (runs.doc[word][1:] == runs.doc[word][:-1])
    size = np.minimum((end - start) // 4, 7)
    form = (((repeats * 3 + case) * 2 + (digit[end] > digit[start])) * 8 + size).astype(np.uint64)
    token[word] = np.where(repeats, np.uint64(1), form + np.uint64(2))

    grams, docs = [token], [runs.doc]
    for n in (2, 3):
        whole = runs.doc[n - 1 :] == runs.doc[: len(runs.doc) - n + 1]
        longer = mixed(grams[-1][: len(token) - n + 1] + np.uint64(n)) + token[n - 1 :]
        grams.append(longer)
        docs.append(np.where(whole, runs.doc[n - 1 :], -1))
    gram, doc = np.concatenate(grams), np.concatenate(docs)
    return (mixed(gram[doc >= 0]) % np.uint64(BUCKETS)).astype(np.int64), doc[doc >= 0]


def fit_log_ratios(docs: DataFrame, good: DataFrame, text_col: str = "text") -> np.ndarray:
    """Per bucket, the logarithm of its share in good documents over its share in all of them.

    All texts are counted. ``good`` has the ``doc_id`` of known good documents; it is sent to every
    task, so it must be a bounded sample. The driver sees one row per bucket. Each bucket starts
    from one made-up n-gram in both models, so unseen ones tell little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for part in text_slices(batches, "text", SCAN_BYTES):
            gram, doc = hashed_ngrams(*bytes_of(part, "text"))
            is_good = part.column("good").to_numpy(zero_copy_only=False).astype(bool)
            total[0] += np.bincount(gram, minlength=BUCKETS)
            total[1] += np.bincount(gram[is_good[doc]], minlength=BUCKETS)
        columns = [pa.array(np.arange(BUCKETS)), *map(pa.array, total)]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "raw", "target"])

    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    marked = texts.join(F.broadcast(good.select("doc_id").withColumn("good", F.lit(True))), "doc_id", "left")
    counted = marked.select("text", F.coalesce("good", F.lit(False)).alias("good"))
    sums = counted.mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket")
    shares = np.ones((2, BUCKETS))
    for bucket, raw, target in sums.agg(F.sum("raw"), F.sum("target")).collect():
        shares[:, bucket] += raw, target
    raw, target = np.log(shares / shares.sum(axis=1, keepdims=True))
    return target - raw


def log_weight(text: Column, log_ratios: np.ndarray, evidence: int) -> Column:
    """Log importance weight of a text: its mean log ratio, times its n-grams up to ``evidence``.

    The limit keeps a long text of slightly unusual form from being damned by its length. A text
    without words has weight 0.
    """

    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        for part in text_slices(iter([batch]), "text", SCAN_BYTES):
            gram, doc = hashed_ngrams(*bytes_of(part, "text"))
            n = np.bincount(doc, minlength=part.num_rows)
            total = np.bincount(doc, log_ratios[gram], part.num_rows)
            out.append(total / np.maximum(n, 1) * np.minimum(n, evidence))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return F.arrow_udf(weigh, "double")(text)


def kth_largest(rows: DataFrame, key: str, k: int) -> float | None:
    """The exact k-th largest value, found by counting ever narrower ranges; no task sorts all rows."""
    low, high, n = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if k <= 0 or not n:
        return None
    k = min(k, n)
    steps = 1000
    while True:
        inside = rows.where(F.col(key).between(low, high))
        place = F.floor((F.col(key) - low) / (high - low) * steps) if high > low else F.lit(0)
        counts = sorted(inside.groupBy(place.alias("at")).agg(F.count("*"), F.min(key), F.max(key)).collect())
        for _, count, least, most in reversed(counts):
            if k <= count:
                break
            k -= count
        if least == most or (least, most) == (low, high):
            return least
        low, high = least, most


def resample(
    docs: DataFrame,
    labels: DataFrame,
    evidence: int = 64,
    least_log_weight: float = -32.0,
    sample_rows: int = 20_000,
    seed: int = 5,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Sample the documents that resemble known good ones, without replacement.

    Two generative models of hashed n-grams, of good documents and of all text, give each document
    an importance weight. Adding Gumbel noise to the log weights and taking the largest k draws k
    documents in proportion to their weights. k is the number of documents whose log weight is at
    least ``least_log_weight``, so the sample has the size of the good part of the corpus: clear
    cases stay or go whatever the noise, and doubtful ones are drawn.

    ``docs`` has ``doc_id``, the text and any other columns; ``labels`` has ``doc_id`` and
    ``quality`` (1: good), of which at most ``sample_rows`` good ones are used. The noise comes from
    the id, so a repeated run draws the same documents, and rows with equal ids are drawn together.

    Returns the chosen rows' columns (all, or those in ``keep``) with ``log_weight`` and ``draw``
    (with noise), which replace columns of these names. Scored rows are written once. Null or
    empty texts have weight 0 and stay. Without good labels all weights are near 0 and all rows stay.
    """
    good = labelled_sample(labels, F.col("quality") == 1, [], sample_rows)
    ratios = fit_log_ratios(docs, good, text_col) if good.head(1) else np.zeros(BUCKETS)
    columns = [c for c in keep or docs.columns if c not in ("log_weight", "draw")]
    uniform = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    weighed = docs.select(*columns, log_weight(F.col(text_col), ratios, evidence).alias("log_weight"))
    draw = F.col("log_weight") - F.log(-F.log(uniform))
    scored = written(weighed.withColumn("draw", draw), "weighed-documents")
    k = scored.where(F.col("log_weight") >= least_log_weight).count()
    lowest = kth_largest(scored.select("draw"), "draw", k)
    return scored.where(F.lit(lowest is not None) & (F.col("draw") >= F.lit(lowest or 0.0)))
