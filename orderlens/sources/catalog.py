"""Reading the batch order tables with declared schemas and registering them for SQL.

Tables are read lazily: nothing here runs a job except what a CSV header or a Parquet footer needs.
Columns are bound to their declared types **by name**, never by position, and a missing file or
declared column raises an error instead of silently turning into NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import parse_datetime_text
from orderlens.sources.schemas import BATCH_TABLES

Tables = Mapping[str, DataFrame]


class MissingColumnError(ValueError):
    """A declared column is absent from a source file."""


def _join(base: str, name: str) -> str:
    return base.rstrip("/") + "/" + name


def bind_schema(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns by name, in declared order, converted to their declared types.

    Values that do not convert become NULL instead of failing the job, and no row is dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source}: declared columns missing: {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        actual = df.schema[f.name].dataType
        c = F.col(f.name)
        if actual != f.dataType:
            if isinstance(actual, T.StringType) and isinstance(f.dataType, T.TimestampType):
                # yyyy-MM-dd HH:mm:ss texts are UTC whatever the session time zone.
                c = F.coalesce(parse_datetime_text(c), c.try_cast(f.dataType))
            else:
                c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read one table file or folder and bind it to ``schema`` by column name; missing columns raise."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # Every column is read as text first, then converted by name.
        options = {"header": "true", "inferSchema": "false", **options}
    df = reader.options(**options).load(path)
    return bind_schema(df, schema, source=path)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a headered CSV file.

    Without a schema the column types are inferred. With one, the columns are read as text and
    converted by name. ``multiline`` keeps quoted fields that contain line breaks in one value; it
    makes each file unsplittable, so use it only where such fields occur.
    """
    opts = {"header": "true"}
    if multiline:
        opts.update({"multiLine": "true", "escape": '"'})
    if schema is None:
        return spark.read.options(inferSchema="true", **opts).csv(path)
    return read_table(spark, path, schema, fmt="csv", **opts)


def load_order_tables(
    spark: SparkSession,
    base_path: str,
    fmt: str = "parquet",
    names: Iterable[str] | None = None,
    register: bool = True,
) -> dict[str, DataFrame]:
    """Read the batch order tables from ``base_path`` and register each as a temp view.

    Files are ``<base_path>/<name>.<fmt>``; ``base_path`` may be any Hadoop URI.
    """
    suffix = {"parquet": ".parquet", "csv": ".csv", "json": ".json", "orc": ".orc"}[fmt]
    wanted = list(names) if names is not None else list(BATCH_TABLES)
    tables: dict[str, DataFrame] = {}
    for name in wanted:
        path = _join(base_path, name + suffix)
        # review texts hold line breaks and doubled quotes
        options = {"multiLine": "true", "escape": '"'} if fmt == "csv" else {}
        df = read_table(spark, path, BATCH_TABLES[name], fmt=fmt, **options)
        if register:
            df.createOrReplaceTempView(name)
        tables[name] = df
    return tables


def table_shapes(tables: Tables) -> DataFrame:
    """One row per table: every stored row counted, and the number of declared columns."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
