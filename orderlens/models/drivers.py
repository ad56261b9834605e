"""How much a trained satisfaction model relies on each of its inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.models.evaluation import roc_auc
from orderlens.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from orderlens.session import shared_folder, wide_rows_compiled

GROUP_ROWS = 10_000


def with_strangers(rows: DataFrame, columns: Sequence[str], key: str = "order_id") -> DataFrame:
    """Adds ``stranger``: the ``columns`` of another row, every row being lent exactly once.

    Rows are dealt at random into groups of about ``GROUP_ROWS``, put into two random orders there, and
    paired by position. The hashes of the keys give the orders, so a repetition pairs the same rows.
    """
    groups = max(1, rows.count() // GROUP_ROWS)
    dealt = rows.withColumn("group", F.pmod(F.xxhash64(F.lit("group"), key), F.lit(groups)))

    def place(order: str):
        return F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64(F.lit(order), key), key)).alias("place")

    lent = dealt.select("group", place("lender"), F.struct(*columns).alias("stranger"))
    return dealt.select("*", place("borrower")).join(lent, ["group", "place"]).drop("group", "place")


def _chances(model: PipelineModel, pairs: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """``feature, label, chance`` of every row as it is (feature '') and with each input taken from its stranger."""
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"stranger.{c}")), F.lit(c)) for c in inputs]
    pairs = pairs.withColumn("changed", F.array_compact(F.array(*differs)))
    variants = pairs.withColumn("swapped", F.explode(F.concat(F.array(F.lit("")), "changed")))
    as_it_is = F.array_except(F.array(F.lit(""), *map(F.lit, inputs)), "changed")
    features = F.when(F.col("swapped") == "", as_it_is).otherwise(F.array("swapped"))
    values = [F.when(F.col("swapped") == c, F.col(f"stranger.{c}")).otherwise(F.col(c)).alias(c) for c in inputs]
    scored = model.transform(variants.select(features.alias("scored_for"), "label", *values))
    return scored.select(F.explode("scored_for").alias("feature"), "label", vector_to_array("probability")[1].alias("chance"))


def satisfaction_drivers(
    model: PipelineModel, rows: DataFrame, inputs: Sequence[str] = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
) -> DataFrame:
    """Ranks ``inputs`` by the area under the ROC curve that is lost when their values are shuffled.

    Each labelled row is scored once as it is and once per input that differs in the row lending its
    value; where it does not differ, the first score holds. All go through the model in one pass. Nothing
    is fitted.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    with wide_rows_compiled(spark):
        pairs = with_strangers(rows.select("order_id", "label", *inputs).checkpoint(eager=True), inputs)
        chances = _chances(model, pairs, inputs).checkpoint(eager=True)
    # one row per input
    areas = roc_auc(chances, "chance", by=["feature"]).checkpoint(eager=True)
    whole = areas.where("feature = ''").select("roc_auc")
    lost = areas.where("feature <> ''").select("feature", whole.scalar().alias("roc_auc"), F.col("roc_auc").alias("shuffled_roc_auc"))
    return lost.withColumn("importance", F.col("roc_auc") - F.col("shuffled_roc_auc")).orderBy(F.desc("importance"), "feature")
