"""Embedding tables: usable rows, their matrices in tasks, and the best rows per query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOTHING_FOUND = pa.table(
    {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vec`` (array of double) of rows that have an id and only finite components.

    Of rows with the same id one counts, that with the smallest vector.
    """
    finite = F.forall(
        "vec", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))
    )
    rows = table.select(
        table[id_col].cast("long").alias("vec_id"), table[vector_col].cast("array<double>").alias("vec")
    )
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("vec").isNotNull() & finite)
    return usable.groupBy("vec_id").agg(F.min("vec").alias("vec"))


def as_other_side(rows: DataFrame) -> DataFrame:
    """The same columns under new identities, so a table can be grouped together with itself."""
    return rows.select(*(F.col(c).alias(c) for c in rows.columns))


def matrix_of(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Rows of an Arrow list column as a matrix; missing components at a row's end are 0."""
    data = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = data.value_lengths().to_numpy(zero_copy_only=False)
    width = max(width, int(length.max(initial=0)))
    out = np.zeros((len(data), width))
    out[np.arange(width) < length[:, None]] = data.flatten().to_numpy()
    return out


def first_per_query(
    query: np.ndarray, row: np.ndarray, score: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of (query, row, score) triples each query's ``k`` best, equal scores by row number."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[best], row[best], score[best]


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """Rank ``query_id, vec_id, score`` rows by score, ties to the smaller ``vec_id``; keep ``k``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
