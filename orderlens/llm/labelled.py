"""Bounded samples of labelled rows, small enough to be sent to every task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, where: Column, columns: list[str], limit: int) -> DataFrame:
    """At most ``limit`` rows that meet ``where``, one per ``doc_id``, the same ones in every run."""
    rows = labels.where(where & F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return rows.select("doc_id", *columns).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
