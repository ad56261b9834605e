"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import fresh_subfolder, session_settings

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ESTIMATED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def shuffles_removed_after_use(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each query that runs inside once it has ended."""
    return session_settings(spark, {SHUFFLE_CLEANUP: "true"})


def broadcasts_by_measured_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Let queries that run inside broadcast only tables whose size Spark has measured.

    Estimates start from the size of compressed files and do not see that ``explode`` makes more rows
    of them, so a table far over the session's limit could be sent through the driver.
    """
    limit = spark.conf.get(MEASURED_BROADCAST, None) or spark.conf.get(ESTIMATED_BROADCAST)
    return session_settings(spark, {ESTIMATED_BROADCAST: "-1", MEASURED_BROADCAST: limit})


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a new folder in the shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation, and the shuffle files
    that led here are freed.
    """
    return _write_and_read(df, fresh_subfolder(df.sparkSession, name))


# Parquet looks at the size of its buffers only every 100 rows unless told otherwise.
LONG_ROWS = {
    "parquet.block.size": str(32 << 20),
    "parquet.block.size.row.check.min": "1",
    "parquet.page.size.row.check.min": "1",
}


def _write_and_read(df: DataFrame, folder: str, options: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    spark = df.sparkSession
    with shuffles_removed_after_use(spark):
        df.write.options(compression="zstd", **options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch(
    spark: SparkSession, options: Mapping[str, str] = MappingProxyType({})
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a ``written`` whose folders are removed again at the end of the block.

    For tables that nothing reads once the block has computed its results. ``options`` go to the
    Parquet writer; tables whose rows take megabytes need ``LONG_ROWS``.
    """
    folders: list[str] = []

    def write(df: DataFrame, name: str) -> DataFrame:
        folders.append(fresh_subfolder(spark, name))
        return _write_and_read(df, folders[-1], options)

    try:
        yield write
    finally:
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def publish_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Keep ``data`` as a file in the shared folder and have Spark hand it to every executor.

    Returns the file's name for ``SparkFiles.get``.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(fresh_subfolder(spark, name))
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(data))
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return path.getName()
