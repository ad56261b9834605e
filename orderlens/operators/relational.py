"""Relational building blocks shared by the reports.

Windows without a partition key are only applied to already-aggregated rows whose count is
bounded by the calendar or the category list (months, quarters, categories, tiers), never to
raw order rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import col_of
from orderlens.session import shared_folder


BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Spark's size estimate of ``df`` from its optimized plan (file sizes, no job is run)."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is known and below ``limit_bytes``.

    Above the limit (or without an estimate) the join is left to the planner, which then
    shuffles both sides and lets adaptive execution split skewed partitions.
    """
    size = estimated_size_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit_bytes else df


def previous_value(
    value: Column | str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> Column:
    """The value of the preceding row present (gaps are skipped), NULL for the first."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.lag(col_of(value)).over(w)


def group_total(value: Column | str, partition_by: Sequence[str] = ()) -> Column:
    """Sum of ``value`` over the rows sharing ``partition_by`` (all rows when empty)."""
    return F.sum(col_of(value)).over(Window.partitionBy(*partition_by))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "ranking",
) -> DataFrame:
    """Keep the first ``n`` rows of each group under a total order; ranks 1..n are distinct.

    The rank filter sits directly on ``row_number`` so Spark plans a per-partition group limit
    before the window.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Global top-n; Spark runs it as a per-partition take-ordered, not a full sort."""
    return df.orderBy(*order_by).limit(n)


def above_mean(df: DataFrame, value: str, materialize: bool = True) -> DataFrame:
    """Rows whose exact ``value`` is strictly above the exact mean of ``value`` over all rows.

    The mean comes from one uncorrelated scalar subquery returning (sum, count), compared as
    value x count > sum so that no rounded quotient enters the comparison. ``df`` is usually an
    aggregate (one row per person or seller); with ``materialize`` it is written once to the
    checkpoint folder first, so the expensive joins and shuffles below it run once rather than
    once for the rows and again for the mean.
    """
    if materialize:
        shared_folder(df.sparkSession)
        df = df.checkpoint(eager=True)
    stats = df.agg(F.struct(F.sum(value).alias("total"), F.count(value).alias("n")).alias("stats")).scalar()
    return df.where(F.col(value) * stats["n"] > stats["total"])
