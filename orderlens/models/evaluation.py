"""Evaluation of label predictions: confusion counts, support-weighted metrics, exact ROC AUC,
model comparison, sample rows and diagnostic profiles.

Everything is an aggregate over the prediction rows. Metrics come from the confusion counts in
one pass; row weights are not used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import rounded_mean
from orderlens.plans.reports import speed_band
from orderlens.session import shared_folder

AUC_BUCKETS = 1024


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """label, prediction, count for every pair that occurs, sorted."""
    return (
        pred.groupBy(label, prediction)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(label, prediction)
    )


def confusion_pivot(matrix: DataFrame, classes=(0.0, 1.0)) -> DataFrame:
    """One row per label, one column per predicted class, empty cells 0."""
    return matrix.groupBy("label").pivot("prediction", list(classes)).agg(F.sum("count")).fillna(0).orderBy("label")


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """accuracy, f1_score, weighted_precision, weighted_recall averaged over classes by support."""
    m = pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))
    support = m.groupBy(F.col(label).alias("c")).agg(F.sum("n").alias("support"))
    predicted = m.groupBy(F.col(prediction).alias("c")).agg(F.sum("n").alias("predicted"))
    correct = m.where(F.col(label) == F.col(prediction)).groupBy(F.col(label).alias("c")).agg(
        F.sum("n").alias("correct")
    )
    per_class = support.join(predicted, "c", "left").join(correct, "c", "left").select(
        "c",
        F.col("support").cast("double").alias("support"),
        F.coalesce(F.col("predicted"), F.lit(0)).cast("double").alias("predicted"),
        F.coalesce(F.col("correct"), F.lit(0)).cast("double").alias("correct"),
    )
    p = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(0.0)
    r = F.col("correct") / F.col("support")
    per_class = per_class.withColumns({"p": p, "r": r})
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    per_class = per_class.withColumn("f1", f1).withColumn("share", F.col("support") / F.sum("support").over(Window.partitionBy()))
    # support_c / n x correct_c / support_c is correct_c / n, so weighted recall is computed as
    # accuracy is and the two agree to the last bit.
    return per_class.agg(
        (F.sum("correct") / F.sum("support")).alias("accuracy"),
        F.sum(F.col("share") * F.col("f1")).alias("f1_score"),
        F.sum(F.col("share") * F.col("p")).alias("weighted_precision"),
        (F.sum("correct") / F.sum("support")).alias("weighted_recall"),
    )


def roc_auc(
    pred: DataFrame, score: str, label: str = "label", buckets: int = AUC_BUCKETS, by: Sequence[str] = ()
) -> DataFrame:
    """Exact area under the ROC curve: P(score of a positive > score of a negative), ties half.

    With ``by``, one area per value of these columns (few, and never NULL); otherwise one over all rows.

    Rows are first reduced to one row per distinct score. The distinct scores are cut into about
    ``buckets`` ranges holding similar numbers of scores (approximate quantiles, so a cluster of
    close scores does not land in one task). Negatives below a score are those of all lower
    buckets, a prefix sum over at most ``buckets`` rows, plus those earlier in its own bucket, a
    window partitioned by bucket. No task sorts all the scores.
    """
    per_score = pred.groupBy(*by, F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"),
        F.count_if(F.col(label) == 0.0).alias("neg"),
    )
    # the quantiles, the buckets and the ranks within them each read these rows
    shared_folder(pred.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    if not by and per_score.isEmpty():
        return pred.sparkSession.createDataFrame([(None,)], "roc_auc double")
    discretizer = QuantileDiscretizer(
        numBuckets=buckets, inputCol="s", outputCol="bucket", relativeError=0.001, handleInvalid="keep"
    )
    per_score = discretizer.fit(per_score).transform(per_score)
    per_bucket = per_score.groupBy(*by, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    before = F.sum("bucket_neg").over(Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    per_bucket = per_bucket.select(*by, "bucket", F.coalesce(before, F.lit(0)).alias("neg_before"))
    # At most ``buckets`` rows per area, so the broadcast is bounded by the parameter.
    joined = per_score.join(F.broadcast(per_bucket), [*by, "bucket"])
    within = F.sum("neg").over(
        Window.partitionBy(*by, "bucket").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = joined.withColumn("neg_below", F.col("neg_before") + F.coalesce(within, F.lit(0)))
    totals = joined.groupBy(*by).agg(
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
        F.sum(2 * F.col("pos") * F.col("neg_below") + F.col("pos") * F.col("neg")).alias("twice_wins"),
    )
    auc = F.when(
        (F.col("p") > 0) & (F.col("n") > 0),
        F.col("twice_wins").cast("double") / (F.lit(2.0) * F.col("p").cast("double") * F.col("n").cast("double")),
    )
    return totals.select(*by, auc.alias("roc_auc"))


def model_metrics(name: str, pred: DataFrame, score: str = "probability_1") -> DataFrame:
    """One comparison row: model name, four metrics and the exact AUC of ``score``."""
    metrics = classification_metrics(pred)
    auc = roc_auc(pred, score).scalar()
    return metrics.select(
        F.lit(name).alias("model"),
        "accuracy",
        "f1_score",
        "weighted_precision",
        "weighted_recall",
        auc.alias("roc_auc"),
    )


def compare_models(predictions: Mapping[str, DataFrame], score: str = "probability_1") -> DataFrame:
    """One row per model, ordered by F1 then AUC descending (then name); the first is the best."""
    rows = [model_metrics(name, pred, score) for name, pred in predictions.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return best_first(out)


def best_first(comparison: DataFrame) -> DataFrame:
    return comparison.orderBy(F.desc("f1_score"), F.desc("roc_auc"), F.asc("model"))


SAMPLE_COLUMNS = [
    "order_id",
    "review_score",
    "label",
    "prediction",
    "payment_value_total",
    "price_total",
    "freight_value_total",
    "delivery_days",
    "delivery_delay_days",
    "is_late_delivery",
    "payment_type",
    "customer_state",
    "seller_state",
    "product_category_name_english",
]


PREVIEW_COLUMNS = [c for c in SAMPLE_COLUMNS if c not in ("price_total", "freight_value_total", "seller_state")]


def predictions_by_model(scored: dict[str, DataFrame]) -> DataFrame:
    """Every model's prediction for every scored row, under the model's name, with figures that explain it."""
    parts = [rows.select(F.lit(name).alias("model"), *PREVIEW_COLUMNS) for name, rows in scored.items()]
    return reduce(DataFrame.union, parts)


def sample_predictions(pred: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` scored rows with the smallest order ids, with the columns that explain them."""
    return pred.select(*SAMPLE_COLUMNS).orderBy("order_id").limit(n)


def _mean(c: str, places: int = 2):
    return rounded_mean(F.sum(c), F.count(c), places)


def diagnose_by_prediction(pred: DataFrame) -> DataFrame:
    """Per label and prediction: rows, mean score, money and delivery figures, late ratio."""
    return (
        pred.groupBy("label", "prediction")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _mean("review_score").alias("avg_review_score"),
            _mean("payment_value_total").alias("avg_payment_value"),
            _mean("price_total").alias("avg_price_total"),
            _mean("freight_value_total").alias("avg_freight_value"),
            _mean("delivery_days").alias("avg_delivery_days"),
            _mean("delivery_delay_days").alias("avg_delivery_delay_days"),
            _mean("is_late_delivery", 4).alias("late_delivery_ratio"),
        )
        .orderBy("label", "prediction")
    )


def diagnose_by_lateness(rows: DataFrame) -> DataFrame:
    """Per late flag (NULL its own group): rows, mean score, payment and days to delivery."""
    return (
        rows.groupBy("is_late_delivery")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _mean("review_score").alias("avg_review_score"),
            _mean("payment_value_total").alias("avg_payment_value"),
            _mean("delivery_days").alias("avg_delivery_days"),
        )
        .orderBy(F.asc_nulls_first("is_late_delivery"))
    )


def diagnose_by_delivery_speed(rows: DataFrame, fast: int = 5, normal: int = 10) -> DataFrame:
    """Per speed band (Unknown without delivery days): rows, mean score, payment and freight."""
    band = speed_band(F.col("delivery_days"), fast, normal, unknown="Unknown")
    return (
        rows.groupBy(band.alias("delivery_group"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            _mean("review_score").alias("avg_review_score"),
            _mean("payment_value_total").alias("avg_payment_value"),
            _mean("freight_value_total").alias("avg_freight_value"),
        )
        .orderBy(F.desc("avg_review_score"))
    )
