"""Profiling and cleaning of the batch order tables.

Profiling never removes anything from the tables later queries read: repeats are reported, not
dropped. Cleaning steps return new DataFrames and never fail on bad text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import parse_datetime_text, parse_score, trim_ws

Tables = Mapping[str, DataFrame]

UNKNOWN = "Unknown"


def schema_report(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per table and column: 1-based position, Spark short type name and nullability."""
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString(), bool(f.nullable))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("column_position", T.IntegerType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("nullable", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _unpivot_counts(wide: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Turn one wide row of per-column counts into (column_name, null_count) rows."""
    return wide.unpivot(list(keep), [f"n_{c}" for c in columns], "metric", "null_count").select(
        *keep,
        F.substring(F.col("metric"), 3, 10_000).alias("column_name"),
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def null_profile(df: DataFrame, table_name: str = "input") -> DataFrame:
    """NULLs per column in one aggregate pass. Blank text and NaN are values, not NULLs."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols]).withColumn(
        "table_name", F.lit(table_name)
    )
    return _unpivot_counts(wide, cols, ["table_name"]).select("table_name", "column_name", "null_count")


def null_profiles(tables: Tables) -> DataFrame:
    return _union([null_profile(df, name) for name, df in tables.items()])


def duplicate_audit(df: DataFrame, table_name: str = "input") -> DataFrame:
    """Row count against the count of distinct whole rows (NULLs equal, text compared exactly)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows_before",
        "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicate_rows"),
    )


def duplicate_audits(tables: Tables) -> DataFrame:
    return _union([duplicate_audit(df, name) for name, df in tables.items()])


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Types, NULL counts, rows and distinct rows of one table from a single aggregation.

    The whole-row grouping that finds distinct rows also carries each group's size, so the NULL
    counts and the row count are sums over the groups: one shuffle per table, partially
    aggregated on the map side even when one row is repeated very often.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    wide = groups.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("table_rows"),
        F.count(F.lit(1)).alias("table_distinct_rows"),
        *[
            F.coalesce(F.sum(F.when(F.col(c).isNull(), F.col("__copies"))), F.lit(0)).alias(f"n_{c}")
            for c in cols
        ],
    ).withColumn("table_name", F.lit(table_name))
    long = _unpivot_counts(wide, cols, ["table_name", "table_rows", "table_distinct_rows"])
    types = F.create_map(
        *[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))]
    )
    return long.select(
        "table_name",
        "column_name",
        types[F.col("column_name")].alias("data_type"),
        "null_count",
        "table_rows",
        "table_distinct_rows",
    )


def profile_tables(tables: Tables) -> DataFrame:
    return _union([profile_table(df, name) for name, df in tables.items()])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once; NULLs compare equal, text exactly, doubles by value."""
    return df.dropDuplicates()


def normalize_timestamps(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Parse yyyy-MM-dd HH:mm:ss texts (UTC) into timestamps; unreadable text becomes NULL."""
    return df.select(*keep, *[parse_datetime_text(c).alias(c) for c in columns])


def normalize_review_dates(reviews: DataFrame) -> DataFrame:
    return normalize_timestamps(
        reviews, ["review_creation_date", "review_answer_timestamp"], keep=["review_id", "order_id"]
    )


def normalize_numerics(df: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Convert columns to numeric types; trimmed text that is not a number becomes NULL."""
    out = []
    for c, t in types.items():
        if isinstance(df.schema[c].dataType, T.StringType):
            out.append(F.when(parse_score(c).isNotNull(), trim_ws(c).try_cast(t)).alias(c))
        else:
            out.append(F.col(c).try_cast(t).alias(c))
    return df.select(*keep, *out)


def normalize_review_scores(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "order_id", parse_score("review_score").alias("review_score"))


def fill_unknown(df: DataFrame, columns: Sequence[str], token: str = UNKNOWN) -> DataFrame:
    """Replace NULL, empty and all-blank text with ``token``; other text is kept untrimmed."""
    fills = {c: _filled(c, token) for c in columns}
    return df.withColumns(fills)


def _filled(c: str, token: str) -> Column:
    return F.when(F.col(c).isNull() | (trim_ws(c) == ""), F.lit(token)).otherwise(F.col(c))


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``subset`` is NULL."""
    return df.dropna(how="any", subset=list(subset))


def reviews_with_scores(reviews: DataFrame) -> DataFrame:
    """Review rows whose score parses, as review_id, order_id, review_score."""
    return drop_missing(normalize_review_scores(reviews), ["review_score"])


VALID_SCORES = (1.0, 2.0, 3.0, 4.0, 5.0)


def review_check_reasons(reviews: DataFrame) -> Column:
    """The failed check names of a review row, in a fixed order; empty when it passes."""
    score = parse_score("review_score")
    checks = [
        ("bad_score", score.isNull() | ~score.isin(*VALID_SCORES)),
        ("bad_creation_date", parse_datetime_text("review_creation_date").isNull()),
        ("bad_answer_timestamp", parse_datetime_text("review_answer_timestamp").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def quarantine_bad_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split review rows into (failing rows with their reasons, passing rows unchanged)."""
    flagged = reviews.withColumn("reasons", review_check_reasons(reviews))
    bad = flagged.where(F.size("reasons") > 0).select(
        "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp", "reasons"
    )
    good = flagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def write_quarantine(bad: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store failing rows as a Parquet table for later inspection (an existing table is an error
    unless another save mode is passed)."""
    bad.write.mode(mode).parquet(path)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
