"""Spark session defaults and the shared folder for checkpoints, archives and saved models."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings every job in this package relies on or benefits from.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package defaults.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that one shuffle
    partition holds roughly 100-200 MB; adaptive execution then coalesces small ones. Scan splits
    follow ``spark.sql.files.maxPartitionBytes`` (128 MB by default), which suits Parquet tables
    of any size; pass ``extra`` to change either for very wide or very skewed tables.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def wide_rows_compiled(spark: SparkSession) -> AbstractContextManager[None]:
    """Let queries that run inside use only generated methods that the JVM compiles.

    It interprets methods of more than 8,000 bytes for good, and one method for a whole stage over tens
    of columns is longer. Spark then makes one per operator and splits it.
    """
    return session_settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir`` for checkpoints and written tables.

    A local session that names none gets a fresh private folder. On a cluster that is an error,
    since each executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="orderlens-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_subfolder(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run's archive or model."""
    import uuid

    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
