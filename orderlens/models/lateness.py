"""The chance that an order arrives after its promised date, from what is known at purchase."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.models.classifiers import deterministic_layout
from orderlens.models.preprocessing import preparation_stages
from orderlens.models.split import TRAIN, split_of
from orderlens.plans.features import every_order_features
from orderlens.session import shared_folder
from orderlens.sources.catalog import Tables

OPEN = "open"
NEVER_ARRIVING = ("delivered", "canceled", "unavailable")

NUMERIC = [
    "estimated_delivery_days",
    "item_count",
    "distinct_seller_count",
    "price_total",
    "freight_value_total",
    "freight_ratio",
    "product_weight_g_avg",
    "product_volume_cm3_avg",
    "payment_installments_max",
    "same_customer_seller_state",
]
# Months and week days are categories: lateness peaks in some of them and does not rise with their number.
CATEGORICAL = ["month", "weekday", "payment_type", "customer_state", "seller_state", "product_category_name_english"]


def orders_to_judge(t: Tables) -> DataFrame:
    """Orders that arrived (split train or test) or may still arrive (split open), with their features."""
    orders = every_order_features(t)
    can_arrive = ~F.lower("order_status").isin(*NEVER_ARRIVING)
    arrived = F.col("has_delivery_info") == 1.0
    split = F.when(arrived, split_of("order_id")).when(can_arrive, F.lit(OPEN))
    return orders.select(
        "order_id",
        split.alias("split"),
        F.col("is_late_delivery").alias("is_late"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        F.col("purchase_month").cast("string").alias("month"),
        F.col("purchase_dayofweek").cast("string").alias("weekday"),
        *CATEGORICAL[2:],
    ).where("split is not null")


def predict_late_deliveries(t: Tables, reg_param: float = 0.001) -> DataFrame:
    """Lateness probability of every open order, and of the delivered orders held out for testing.

    Neither an order's status nor any time after its purchase is an input. Classes are not weighted, so
    the probabilities are of the size of the real share of late orders.
    """
    shared_folder(t["order_headers"].sparkSession)
    orders = deterministic_layout(orders_to_judge(t)).checkpoint(eager=True)
    learner = LogisticRegression(featuresCol="features", labelCol="is_late", maxIter=60, regParam=reg_param)
    model = Pipeline(stages=[*preparation_stages(NUMERIC, CATEGORICAL), learner]).fit(orders.where(F.col("split") == TRAIN))
    judged = model.transform(orders.where(F.col("split") != TRAIN))
    return judged.select("order_id", "split", "is_late", vector_to_array("probability")[1].alias("late_probability"))
