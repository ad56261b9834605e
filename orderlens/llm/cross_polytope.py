"""Approximate nearest neighbours by cross-polytope hashing with exact reranking."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import written
from orderlens.llm.top_k_search import best_by_blocks
from orderlens.llm.vectors import (
    NOTHING_FOUND,
    as_other_side,
    best_per_query,
    first_per_query,
    matrix_of,
    usable_vectors,
)

BUCKET_ROWS = 8192  # rows of one bucket that one task compares with its queries
LONG = 1.5  # rows longer than this many median lengths meet every query


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Normalised fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pair = rows.reshape(n, -1, 2, step)
        rows = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2)
        step *= 2
    return rows.reshape(n, width) / np.sqrt(width)


def nearest_axes(rows: np.ndarray, table: int, n_axes: int, seed: int) -> np.ndarray:
    """The ``n_axes`` signed axes nearest to each row after the table's pseudo-rotation.

    A pseudo-rotation is three rounds of random sign flips, each followed by a Hadamard transform.
    Axis ``i`` has the numbers ``2 * i`` (positive direction) and ``2 * i + 1`` (negative).
    """
    width = 1 << max(1, rows.shape[1] - 1).bit_length()
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        rows = hadamard(rows * flip)
    along = np.stack([rows, -rows], axis=2).reshape(len(rows), 2 * width)
    return np.argsort(-along, axis=1, kind="stable")[:, :n_axes]


def _hashed(rows: DataFrame, tables: int, n_axes: int, seed: int) -> DataFrame:
    """Each row once per table and near axis, with the number of that bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = matrix_of(batch.column("unit"))
            for table in range(tables):
                axes = nearest_axes(unit, table, n_axes, seed)
                row = pa.array(np.repeat(np.arange(len(unit)), axes.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((table << 32) + axes.reshape(-1)),
                        *(batch.column(c).take(row) for c in ("vec_id", "vec")),
                    ],
                    ["bucket", "vec_id", "vec"],
                )

    return rows.mapInArrow(run, "bucket long, vec_id long, vec array<double>")


def _nearest_in_bucket(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Exact inner products of a bucket's queries with its rows; the ``k`` best of each query."""
    if not queries.num_rows or not rows.num_rows:
        return NOTHING_FOUND
    query_id, vec_id = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    order = np.argsort(vec_id)
    vec_id = vec_id[order]
    a, b = matrix_of(queries["vec"]), matrix_of(rows["vec"])[order]
    parts = []
    for lo in range(0, len(a), 256):
        score = a[lo : lo + 256] @ b.T
        score[query_id[lo : lo + 256, None] == vec_id] = -np.inf
        last = max(0, len(vec_id) - k)
        floor = np.partition(score, last, axis=1)[:, last, None]
        q, r = np.nonzero((score >= floor - 1e-9 * np.abs(floor)) & (score > -np.inf))
        # matrix products round by their shape; sums of one row's products do not, so ties stay ties
        q, r, best = first_per_query(q, r, (a[lo + q] * b[r]).sum(axis=1), k)
        parts.append((query_id[lo + q], vec_id[r], best))
    return pa.table([np.concatenate(x) for x in zip(*parts)], ["query_id", "vec_id", "score"])


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 12,
    probes: int = 10,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` found rows of largest inner product for each query, the query itself left out.

    Rows are indexed in ``tables`` hash tables under the signed axis nearest to their direction; a
    query looks at its ``probes`` nearest axes in each. A row much longer than most can have a large
    inner product with queries of quite another direction, so such rows are not hashed but meet
    every query. Candidates are ranked by the exact inner product of the original vectors. A bucket
    of many rows is spread over several tasks, and each returns the ``k`` best per query. Queries
    whose buckets hold fewer than ``k`` rows meet every row.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id, rank`` (from 1), ``vec_id,
    score``; equal scores go to the smaller ``vec_id``. Rows without an id, or whose vector is
    null, zero or holds null or non-finite components, take no part; repeated ids count once.
    """
    square = F.aggregate("vec", F.lit(0.0), lambda total, x: total + x * x)
    rows = usable_vectors(table, id_col, vector_col).withColumn("norm", F.sqrt(square))
    rows = rows.where(F.col("norm") > 0)
    median = F.percentile_approx("norm", 0.5)
    median, longest, width = rows.select(median, F.max("norm"), F.max(F.size("vec"))).first()
    if longest is None:
        return best_per_query(
            table.sparkSession.createDataFrame([], "query_id long, vec_id long, score double"), k
        )
    even = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.get("vec", i), F.lit(0.0))
    )
    rows = rows.withColumn("vec", F.when(F.size("vec") == width, F.col("vec")).otherwise(even))
    is_long = F.col("norm") > LONG * median
    unit = F.transform("vec", lambda x: x / F.col("norm")).alias("unit")
    indexed = _hashed(rows.where(~is_long).select("vec_id", "vec", unit), tables, 1, seed)
    probing = _hashed(rows.where(is_query).select("vec_id", "vec", unit), tables, probes, seed)

    # one row per bucket, at most tables x signed axes, so the sizes can go to every task
    tasks = F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("tasks")
    sizes = F.broadcast(written(indexed.groupBy("bucket").agg(tasks), "bucket-sizes"))
    share = F.pmod(F.xxhash64("vec_id"), "tasks").cast("int")
    indexed = indexed.join(sizes, "bucket").withColumn("share", share).drop("tasks")
    shares = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    probing = probing.join(sizes, "bucket").withColumn("share", shares).drop("tasks")

    found = (
        probing.groupBy("bucket", "share")
        .cogroup(as_other_side(indexed).groupBy("bucket", "share"))
        .applyInArrow(
            lambda queries, rows: _nearest_in_bucket(queries, rows, k),
            "query_id long, vec_id long, score double",
        )
    )
    # the same pair can meet in several tables, with sums that differ in the last bit
    pairs = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = written(best_per_query(pairs, k), "neighbours")

    served = best.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    queries = rows.where(is_query).select("vec_id", "vec")
    if longest > LONG * median:
        long = best_by_blocks(queries, rows.where(is_long).select("vec_id", "vec"), k)
        best = best_per_query(best.drop("rank").union(long), k)
    lacking = queries.join(served, "vec_id", "left_anti")
    if lacking.isEmpty():
        return best
    exact = best_per_query(best_by_blocks(lacking, rows.select("vec_id", "vec"), k), k)
    return best.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(exact)
