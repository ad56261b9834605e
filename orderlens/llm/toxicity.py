"""Toxicity scores from boosted trees over dense features of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import labelled_sample
from orderlens.llm.rolling_hash import RollingHash, mixed
from orderlens.llm.storage import written
from orderlens.llm.text_batches import bytes_of, text_slices
from orderlens.llm.token_runs import WORD, counter, token_runs

SCAN_BYTES = 1 << 20
STEMS = (4, 5, 6)  # lengths in bytes of word beginnings that the lexicon may hold, beside whole words
NEAR_WORDS = 6  # words between an insult and the person it is aimed at
LEXICON_SIZE = 4096

FEATURES = [
    "insult_density",
    "stem_density",
    "insults",
    "near_second_person",
    "second_person_density",
    "capital_share",
    "shouted_words",
    "exclamation_density",
    "sign_density",
    "disguised_words",
    "log_words",
]

# Words that address a reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split()


def _table(changes: dict[bytes, bytes]) -> np.ndarray:
    out = np.arange(256, dtype=np.uint8)
    for source, target in changes.items():
        out[list(source)] = list(target)
    return out


# Small letters, with the digits and signs that stand in for letters undone.
_PLAIN = _table({bytes(range(65, 91)): bytes(range(97, 123)), b"01345789@$": b"oieastbgas"})
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) > 127)
_STANDS_IN = np.isin(np.arange(256), list(b"01345789@$*"))


class _Words:
    """The words of a slice's texts with their codes: of the whole word, and of each beginning."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.runs = token_runs(data, bounds)
        word = self.runs.kind == WORD
        self.start, self.end, self.doc = (x[word] for x in (self.runs.start, self.runs.end, self.runs.doc))
        rolling = RollingHash(_PLAIN[data])
        self.whole = rolling.of(self.start, self.end)
        # a stem's code differs from that of the same letters as a whole word; 0 for shorter words
        self.stems = [
            np.where(
                self.end - self.start > n,
                mixed(rolling.of(self.start, np.minimum(self.start + n, len(data))) + np.uint64(n)),
                np.uint64(0),
            )
            for n in STEMS
        ]


def _codes(words: list[str]) -> np.ndarray:
    data = [w.encode() for w in words]
    bounds = np.cumsum([0, *map(len, data)])
    return np.sort(RollingHash(_PLAIN[np.frombuffer(b"".join(data), np.uint8)]).of(bounds[:-1], bounds[1:]))


def _is_in(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which codes occur in the short sorted array ``known``; a bit table sorts most out first."""
    mask = np.uint64((1 << 18) - 1)
    maybe = np.zeros(1 << 18, bool)
    maybe[(known & mask).astype(np.int64)] = True
    out = maybe[(codes & mask).astype(np.int64)]
    at = np.flatnonzero(out)
    if len(at):
        found = np.minimum(np.searchsorted(known, codes[at]), len(known) - 1)
        out[at] = known[found] == codes[at]
    return out


def learn_lexicon(texts: DataFrame, least_share: float = 0.01, least_lift: float = 20.0) -> np.ndarray:
    """Codes of words and word beginnings that mark toxic texts, from rows of ``text, toxic``.

    An entry occurs in at least ``least_share`` of the toxic texts (and in four), and
    ``least_lift`` times as often in toxic as in other texts. The most frequent ``LEXICON_SIZE``
    entries are kept. ``texts`` must be a bounded sample.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SCAN_BYTES):
            words = _Words(*bytes_of(part, "text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False) == 1
            pairs = np.zeros((1 + len(STEMS)) * len(words.doc), [("code", np.uint64), ("doc", np.int64)])
            pairs["code"] = np.concatenate([words.whole, *words.stems])
            pairs["doc"] = np.tile(words.doc, 1 + len(STEMS))
            pairs = np.unique(pairs)
            code, place = np.unique(pairs["code"], return_inverse=True)
            in_toxic = np.bincount(place, toxic[pairs["doc"]], len(code)).astype(np.int64)
            in_all = np.bincount(place, minlength=len(code))
            columns = [pa.array(code.view(np.int64)), pa.array(in_toxic), pa.array(in_all - in_toxic)]
            yield pa.RecordBatch.from_arrays(columns, ["code", "toxic", "other"])

    n_toxic, n = texts.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count("*")).first()
    counts = texts.mapInArrow(run, "code long, toxic long, other long").where("code <> 0")
    sums = counts.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    lift = F.col("toxic") / max(n_toxic, 1) / ((F.col("other") + 0.5) / max(n - n_toxic, 1))
    marks = sums.where((F.col("toxic") >= max(4, least_share * n_toxic)) & (lift >= least_lift))
    best = marks.orderBy(F.desc("toxic"), "code").limit(LEXICON_SIZE).select("code").collect()
    return np.sort(np.array([r.code for r in best], np.int64).view(np.uint64))


def text_features(data: np.ndarray, bounds: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    n = len(bounds) - 1
    words = _Words(data, bounds)
    doc = words.doc

    def per_text(flags: np.ndarray, of: np.ndarray = doc) -> np.ndarray:
        return np.bincount(of[flags], minlength=n).astype(float)

    n_words = np.bincount(doc, minlength=n)
    scale = 1 / np.maximum(n_words, 1)
    insult = _is_in(words.whole, lexicon) if len(lexicon) else np.zeros(len(doc), bool)
    stem = np.zeros(len(doc), bool)
    for codes in words.stems if len(lexicon) else ():
        stem |= _is_in(codes, lexicon)
    you = _is_in(words.whole, _codes(SECOND_PERSON))

    hit, aimed = np.flatnonzero(insult | stem), np.flatnonzero(you)
    near = np.zeros(len(doc), bool)
    if len(hit) and len(aimed):
        after = np.searchsorted(aimed, hit)
        for side in (np.minimum(after, len(aimed) - 1), np.maximum(after - 1, 0)):
            person = aimed[side]
            near[hit] |= (abs(person - hit) <= NEAR_WORDS) & (doc[person] == doc[hit])

    upper, letter, stand_in = (counter(t[data]) for t in (_UPPER, _LETTER, _STANDS_IN))
    length = words.end - words.start
    shouted = (upper[words.end] - upper[words.start] == length) & (length > 2)
    letters = letter[words.end] - letter[words.start]
    disguised = (letters > 0) & (stand_in[words.end] > stand_in[words.start])
    text_upper, text_letters = (np.diff(c[bounds]) for c in (upper, letter))
    sign = np.flatnonzero(words.runs.kind != WORD)
    exclaims = np.isin(data[words.runs.start[sign]], list(b"!?"))
    signs = words.runs.doc[sign]
    return np.column_stack(
        [
            per_text(insult) * scale,
            per_text(stem) * scale,
            np.log1p(per_text(insult | stem)),
            np.log1p(per_text(near)),
            per_text(you) * scale,
            text_upper / np.maximum(text_letters, 1),
            per_text(shouted) * scale,
            per_text(exclaims, signs) * scale,
            np.bincount(signs, minlength=n) * scale,
            per_text(disguised) * scale,
            np.log1p(n_words),
        ]
    )


def feature_column(text: Column, lexicon: np.ndarray) -> Column:
    """The dense features of each whole text as a vector; null counts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        parts = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", SCAN_BYTES)
        rows = [text_features(*bytes_of(p, "text"), lexicon) for p in parts]
        values = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
        offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES))
        return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1)))

    return array_to_vector(F.arrow_udf(compute, "array<double>")(text))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    may_learn: Column | None = None,
    sample_rows: int = 20_000,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is toxic.

    ``docs`` has ``doc_id``, the text and any other columns; ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1). At most ``sample_rows`` labelled rows that meet ``may_learn`` (a condition on
    ``doc_id``) are learnt from: half of them give the lexicon, three tenths train the trees, and
    the rest calibrate the trees' output by isotonic regression. Only the text enters a score.

    Returns the rows' columns (all, or those in ``keep``) with ``score``, which replaces a column of
    that name. Null and empty texts are scored like others. Repeated rows get equal scores. Where
    the labels leave no toxic or no clean rows to train on, every score is the share of toxic labels;
    where they leave none of either to calibrate by, scores are the trees' own probabilities.
    """
    allowed = F.col("toxic").isin(0, 1) & (F.lit(True) if may_learn is None else may_learn)
    sample = labelled_sample(labels, allowed, ["toxic"], sample_rows)
    texts = docs.select("doc_id", F.col(text_col).alias("text")).join(F.broadcast(sample), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10)).alias("part")
    learning = written(texts.select("text", F.col("toxic").cast("double").alias("toxic"), part), "toxicity-sample")
    columns = [c for c in keep or docs.columns if c != "score"]

    lexicon = learn_lexicon(learning.where("part < 5"))
    known = written(
        learning.where("part >= 5").select(
            "toxic", "part", feature_column(F.col("text"), lexicon).alias("features")
        ),
        "toxicity-features",
    )
    train = known.where("part < 8")
    if train.select("toxic").distinct().count() < 2:
        share = learning.agg(F.avg("toxic")).first()[0] or 0.0
        return docs.select(*columns, F.lit(share).alias("score"))
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(train)
    # the caller's columns travel as one, so that their names cannot clash with the models'
    scored = docs.select(F.struct(*columns).alias("row"), feature_column(F.col(text_col), lexicon).alias("features"))
    scored = _chance(trees, scored)
    held = _chance(trees, known.where("part >= 8"))
    if held.select("toxic").distinct().count() < 2:
        return scored.select("row.*", F.col("chance").alias("score"))
    calibrated = IsotonicRegression(labelCol="toxic", featuresCol="chance", predictionCol="score").fit(held)
    return calibrated.transform(scored).select("row.*", "score")


def _chance(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``chance``, the trees' uncalibrated probability."""
    return trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])
