"""Exact top-k search by inner product: columnar branch and bound over blocks of dimensions."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.vectors import (
    NOTHING_FOUND,
    as_other_side,
    best_per_query,
    first_per_query,
    matrix_of,
    usable_vectors,
)

BLOCK_ROWS = 8192  # rows of either side that meet in one task
BLOCK_DIMENSIONS = 16


def _rest_norms(rows: np.ndarray) -> np.ndarray:
    """Length of each row's part from each dimension block on; one column per block, then 0."""
    squares = np.add.reduceat(rows**2, range(0, rows.shape[1], BLOCK_DIMENSIONS), axis=1)
    rest = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])
    return np.hstack([rest, np.zeros((len(rows), 1))])


def search_block(
    queries: np.ndarray, rows: np.ndarray, k: int, own: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows that can be among a query's ``k`` best: (query index, row index, score).

    ``own`` has the row index of each query, or -1. Inner products grow by one block of dimensions
    at a time over column-major rows. What the remaining dimensions can add is at most the product
    of the two remaining lengths, so rows whose upper bound is under the k-th best lower bound are
    dropped before the next block.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    columns = np.ascontiguousarray(rows.T)
    row_rest, query_rest = _rest_norms(rows), _rest_norms(queries)
    blocks = range(0, rows.shape[1], BLOCK_DIMENSIONS)
    for q, query in enumerate(queries):
        alive = np.arange(len(rows))
        if own[q] >= 0:
            alive = np.delete(alive, own[q])
        score = np.zeros(len(alive))
        for b, at in enumerate(blocks, 1):
            some = slice(at, at + BLOCK_DIMENSIONS)
            part = columns[some] if len(alive) == len(rows) else columns[some][:, alive]
            score += query[some] @ part
            if len(alive) > k:
                slack = query_rest[q, b] * row_rest[alive, b] * (1 + 1e-9) + 1e-9 * np.abs(score)
                floor = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= floor
                alive, score = alive[keep], score[keep]
        found.append((np.full(len(alive), q), alive, score))
    return tuple(np.concatenate(x) for x in zip(*found))


def best_by_blocks(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: each query's ``k`` best within every block of rows.

    Both tables have ``vec_id`` and ``vec``. They are cut into blocks of bounded size by a hash of
    the id, and each pair of blocks is one task's work.
    """
    row_blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(queries.count() / BLOCK_ROWS))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.withColumn("qb", own(query_blocks)).withColumn("rb", every(row_blocks))
    right = rows.withColumn("rb", own(row_blocks)).withColumn("qb", every(query_blocks))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return NOTHING_FOUND
        query_id, vec_id = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        order = np.argsort(vec_id)
        vec_id = vec_id[order]
        a, b = matrix_of(queries["vec"], 1), matrix_of(rows["vec"], 1)[order]
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
        place = np.minimum(np.searchsorted(vec_id, query_id), len(vec_id) - 1)
        q, r, score = search_block(a, b, k, np.where(vec_id[place] == query_id, place, -1))
        # rows ascend by id, so of equal scores the smaller ids come first
        q, r, score = first_per_query(q, r, score, k)
        return pa.table({"query_id": query_id[q], "vec_id": vec_id[r], "score": score})

    return (
        left.groupBy("qb", "rb")
        .cogroup(as_other_side(right).groupBy("qb", "rb"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )


def exact_top_k(
    table: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: float = 64.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, the query itself left out.

    Components count as ``floor(scale * x)``, so scores are integers, exact below 2^53. ``is_query``
    is a condition on ``vec_id``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go to the smaller
    ``vec_id``. Rows without an id, or whose vector is null or holds null or non-finite components,
    take no part; repeated ids count once; missing trailing components count as 0.
    """
    whole = F.transform("vec", lambda x: F.floor(x * scale).cast("double"))
    rows = usable_vectors(table, id_col, vector_col).withColumn("vec", whole)
    found = best_by_blocks(rows.where(is_query), rows, k)
    return best_per_query(found.withColumn("score", F.col("score").cast("long")), k)
