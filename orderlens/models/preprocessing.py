"""Feature preparation fitted on training rows only: median fill, category indexes, one-hot
blocks, the assembled raw vector and its scaling.

The MLlib stages are fitted once and shared by every classifier. The category index and one-hot
positions are also available as plain DataFrames, computed with grouped counts and a window over
the distinct values of each column (a bounded set: statuses, payment types, states, categories).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

RELATIVE_ERROR = 0.0001


def imputed_name(c: str) -> str:
    return f"{c}_imputed"


def preparation_stages(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    relative_error: float = RELATIVE_ERROR,
) -> list:
    """Median fill, frequency index, one-hot (no slot dropped), assembly and scaling."""
    imputer = Imputer(
        strategy="median",
        inputCols=list(numeric),
        outputCols=[imputed_name(c) for c in numeric],
        relativeError=relative_error,
    )
    indexer = StringIndexer(
        inputCols=list(categorical),
        outputCols=[f"{c}_index" for c in categorical],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in categorical],
        outputCols=[f"{c}_onehot" for c in categorical],
        dropLast=False,
    )
    assembler = VectorAssembler(
        inputCols=[imputed_name(c) for c in numeric] + [f"{c}_onehot" for c in categorical],
        outputCol="raw_features",
        handleInvalid="keep",
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    return [imputer, indexer, encoder, assembler, scaler]


def fit_preparation(train: DataFrame, relative_error: float = RELATIVE_ERROR) -> PipelineModel:
    """Fit every preparation stage on training rows only."""
    return Pipeline(stages=preparation_stages(relative_error=relative_error)).fit(train)


def impute_medians(
    train: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    relative_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """column_name, median: the training median of each numeric feature, in feature order.

    NaN and NULL are ignored; the median is an observed value within ``relative_error`` x n
    ranks of the middle, as computed by the Greenwald-Khanna summary MLlib uses.
    """
    model = Imputer(
        strategy="median",
        inputCols=list(numeric),
        outputCols=[imputed_name(c) for c in numeric],
        relativeError=relative_error,
    ).fit(train)
    wide = model.surrogateDF.select(*[F.col(c).cast("double").alias(c) for c in numeric])
    position = F.create_map(*[x for i, c in enumerate(numeric) for x in (F.lit(c), F.lit(i))])
    long = wide.unpivot([], list(numeric), "column_name", "median")
    return long.orderBy(position[F.col("column_name")]).select("column_name", "median")


def _categories_long(df: DataFrame, categorical: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    return df.unpivot(list(keep), list(categorical), "column_name", "category")


def index_categories(train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """column_name, category, category_index: 0 for the most frequent training value.

    Equal counts are ordered by value. The window is partitioned by column and sees one row per
    distinct value.
    """
    counts = (
        _categories_long(train.select(*categorical), categorical)
        .where(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("category"))
    return counts.select(
        "column_name", "category", (F.row_number().over(w) - 1).cast("int").alias("category_index")
    )


def one_hot_positions(
    df: DataFrame,
    index: DataFrame,
    key: str = "order_id",
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """key, column_name, slot, size for every row and categorical column.

    ``size`` is the number of training values plus one; values unseen in training share the
    last slot.
    """
    sizes = index.groupBy("column_name").agg((F.count(F.lit(1)) + 1).cast("int").alias("size"))
    long = _categories_long(df.select(key, *categorical), categorical, keep=[key])
    joined = long.join(index, ["column_name", "category"], "left").join(sizes, "column_name", "left")
    size = F.coalesce(F.col("size"), F.lit(1))
    slot = F.coalesce(F.col("category_index"), size - 1).cast("int")
    return joined.select(key, "column_name", slot.alias("slot"), size.alias("size"))


def assembled(prepared: DataFrame, key: str = "order_id") -> DataFrame:
    """key, raw_features as an array of doubles."""
    return prepared.select(key, vector_to_array("raw_features").alias("raw_features"))


def scaled(prepared: DataFrame, key: str = "order_id") -> DataFrame:
    """key, features (raw slots divided by their training standard deviation) as doubles."""
    return prepared.select(key, vector_to_array("features").alias("features"))
