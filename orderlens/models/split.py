"""Repeatable train/test assignment and class balancing weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def split_of(key: Column | str, seed: int = 42, train_percent: int = 80) -> Column:
    """``train`` or ``test`` from a hash of ``"<seed>:<key>"``.

    The first 8 hex digits of the MD5 are read as an unsigned integer; the row is in train when
    that number modulo 100 is below ``train_percent``. The assignment depends only on the key,
    so it never changes with partitioning, reruns or cluster size.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < train_percent, F.lit(TRAIN)).otherwise(F.lit(TEST))


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    key: str | None = "order_id",
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test). With ``key`` the split is hashed and stable; without, random."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    share = int(round(100 * weights[0] / sum(weights)))
    tagged = df.withColumn("split", split_of(key, seed, share))
    train = tagged.where(F.col("split") == TRAIN).drop("split")
    test = tagged.where(F.col("split") == TEST).drop("split")
    return train, test


def split_assignment(df: DataFrame, seed: int = 42, key: str = "order_id", train_percent: int = 80) -> DataFrame:
    """key, split for every row."""
    return df.select(key, split_of(key, seed, train_percent).alias("split"))


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """label, class_weight = training rows / (labels present x rows of this label).

    The window runs over one row per label, so its single partition holds a handful of rows.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    total = F.sum("n").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    return counts.select(
        label, (total.cast("double") / (classes * F.col("n")).cast("double")).alias("class_weight")
    )


def with_class_weights(df: DataFrame, weights: DataFrame, label: str = "label") -> DataFrame:
    """Attach each row's class weight. ``weights`` has one row per label, so it is broadcast."""
    return df.join(F.broadcast(weights), label, "left")
