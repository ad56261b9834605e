"""Near-duplicate documents by MinHash: sets of word shingles that are at least 85 % alike."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.rolling_hash import mixed
from orderlens.llm.simhash_groups import shingle_hashes
from orderlens.llm.storage import scratch, written
from orderlens.llm.text_batches import text_slices

SHINGLE_WORDS = 3
PERCENT = 85
# (bands, minima in each). Two sets that are 85 % alike share no band once in two million times;
# differences that are 60 % alike, once in 2,500 times.
SET_BANDS = 25, 5
DIFFERENCE_BANDS = 32, 3
# Sets in one bucket up to which each is compared with each: at first, and among those left over,
# where larger buckets are rare and each further round costs more than the pairs it saves.
FEW, FEW_LEFT_OVER = 8, 64


@lru_cache(maxsize=2)
def _donors(bins: int) -> np.ndarray:
    """For every bin, the order in which it asks the bins for a value when it is empty."""
    return np.array([np.random.default_rng([7, i]).permutation(bins) for i in range(bins)])


def band_keys(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Bucket numbers of a non-empty sorted set of 64-bit hashes, one per band.

    One pass over the set fills all minima: each hash belongs to one bin, and its least hash is the
    bin's value. An empty bin takes the value of the first filled bin in an order of its own, so two
    sets agree in it as often as they are alike.
    """
    bins = bands * rows
    place = (hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)  # ascends with the hash
    filled, first = np.unique(place.astype(np.int64), return_index=True)
    value = np.zeros(bins, np.uint64)
    value[filled] = hashes[first]
    if len(filled) < bins:
        has = np.zeros(bins, bool)
        has[filled] = True
        donors = _donors(bins)[~has]
        value[~has] = value[donors[np.arange(len(donors)), has[donors].argmax(axis=1)]]
    key = np.arange(bands, dtype=np.uint64)
    for row in value.reshape(bands, rows).T:
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key


def _shingle_set(text: bytes | None, words: int) -> np.ndarray:
    return np.unique(np.frombuffer(shingle_hashes(text or b"", words), ">u8")).astype(np.uint64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``node`` (digest of the shingle set), ``n_shingles`` and ``buckets`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [_shingle_set(t, words) for t in part.column("text").cast(pa.binary()).to_pylist()]
            columns = [
                part.column("doc_id"),
                pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([band_keys(s, *SET_BANDS).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "n_shingles", "buckets"])

    return docs.mapInArrow(run, "doc_id long, node binary, n_shingles long, buckets array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``node`` and ``hashes`` (the whole shingle set) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sets = [_shingle_set(t, words) for t in part.column("text").cast(pa.binary()).to_pylist()]
            columns = [[xxhash.xxh3_128_digest(s) for s in sets], [s.tobytes() for s in sets]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns], ["node", "hashes"])

    return docs.select("text").mapInArrow(run, "node binary, hashes binary")


def _candidates(members: DataFrame, few_nodes: int) -> DataFrame:
    """Pairs ``a, b`` to compare, from rows of ``bucket``, ``node`` and ``open``.

    Buckets in which no node is ``open`` are done. Up to ``few_nodes`` are paired with each other. In a
    larger bucket every node is paired with one centre only (``star``): the node that shares most buckets
    with others, which tends to be the text that the others were made from.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), F.max("open").alias("any_open"))
    rows = written(members.join(sizes.where("size > 1 and any_open"), "bucket").drop("any_open"), "buckets")
    few = rows.where(F.col("size") <= few_nodes)
    one, other = (few.select("bucket", F.col("node").alias(n), F.col("open").alias(f"open_{n}")) for n in "ab")
    pairs = one.join(other, "bucket").where("a < b and (open_a or open_b)").select("a", "b", F.lit(False).alias("star"))

    crowd = rows.where(F.col("size") > few_nodes)
    shared = crowd.groupBy("node").agg(F.sum("size").alias("shared"))
    centres = crowd.join(shared, "node").groupBy("bucket").agg(F.max(F.struct("shared", "node")).alias("centre"))
    star = crowd.join(centres, "bucket").select(F.col("centre.node").alias("a"), F.col("node").alias("b"), F.lit(True))
    return pairs.union(star.where("a <> b")).groupBy("a", "b").agg(F.max("star").alias("star"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, linked``; for pairs of a star also the ``buckets`` of the difference of both sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, buckets = [], []
            for star, *both in zip(*(batch.column(c).to_pylist() for c in ("star", "hashes_a", "hashes_b"))):
                x, y = (np.frombuffer(h, np.uint64) for h in both)
                differ = np.setxor1d(x, y, assume_unique=True)
                union = (len(x) + len(y) + len(differ)) // 2
                linked.append(100 * (union - len(differ)) >= percent * union)
                buckets.append(band_keys(differ, *DIFFERENCE_BANDS).view(np.int64) if star else None)
            found = [pa.array(linked, pa.bool_()), pa.array(buckets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *found], ["a", "b", "linked", "buckets"])

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("hashes").alias(f"hashes_{side}")), side)
    return pairs.mapInArrow(run, "a binary, b binary, linked boolean, buckets array<long>")


def _links(classes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of alike shingle sets that connect all sets which alike ones connect.

    Two alike sets that differ from a centre in separate places are both alike to the centre, so
    its star connects them. Alike sets that it does not connect must share much of their difference
    from it. Stars with nodes left over therefore go on: their members are put into buckets by the
    difference from the centre, and these give new pairs, until nothing is left over.
    """
    members = classes.select(F.explode("buckets").alias("bucket"), "node", F.lit(True).alias("open"))
    with scratch(docs.sparkSession) as write:
        pairs = write(_candidates(members, FEW), "pairs")
        involved = pairs.select("a").union(pairs.select("b")).distinct()
        ids = classes.join(involved.toDF("node"), "node", "left_semi").select("first_id").distinct()
        texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["first_id"]), "left_semi")
        sets = write(_sets(texts, words).dropDuplicates(["node"]), "shingle-sets")
        tested, links = pairs, []
        while not pairs.isEmpty():
            compared = written(_compared(pairs, sets, percent), "compared")
            links.append(compared.where("linked").select("a", "b"))
            around = compared.where("buckets is not null")
            left_over = around.groupBy("a").agg(F.min("linked").alias("all")).where("not all").select("a")
            members = around.join(left_over, "a").select("a", "b", "linked", F.explode("buckets").alias("bucket"))
            members = members.select(F.xxhash64("a", "bucket").alias("bucket"), F.col("b").alias("node"), (~F.col("linked")).alias("open"))
            either = tested.select("a", "b").union(tested.select("b", "a"))
            pairs = write(_candidates(members, FEW_LEFT_OVER).join(either, ["a", "b"], "left_anti"), "pairs")
            tested = tested.union(pairs)
    return reduce(DataFrame.union, links, docs.sparkSession.createDataFrame([], "a binary, b binary"))


def alike_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose sets of word shingles are alike, directly or through others.

    Two documents are linked if their common shingles are at least ``percent`` of all shingles of
    both; every link is confirmed on the full sets. A-Z count as a-z; a text of fewer words than a
    shingle has is one shingle; a text without words (or null) is linked with nothing.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the smallest ``doc_id`` of
    the group) and ``kept`` (whether that is the row's own). Rows that share an id and a text are
    kept or left together. Rows without an id take part; they are kept if their group has no id at
    all. Other columns are not read, whatever their names.

    Texts with equal sets count as one before anything is compared, and a bucket gives one pair per
    member or, if it is small, a bounded number, so large groups of copies cost no more than their size.
    """
    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    described = written(_described(rows, words), "described-documents")
    classes = described.where("n_shingles > 0").groupBy("node")
    classes = written(classes.agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")), "distinct-sets")
    roots = connected_components(_links(classes, rows, words, percent)).toDF("node", "root")
    rooted = classes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = written(rooted.join(first, "root").select("node", "component_id"), "set-groups")
    found = described.join(groups, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
