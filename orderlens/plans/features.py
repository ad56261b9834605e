"""The order-level feature table the satisfaction models train on, and its parts.

Every many-row table is rolled up to one row per order before it is joined, so the final joins
are one-to-one on ``order_id`` and the roll-ups' hash partitioning on ``order_id`` is reused by
the joins instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    day_diff,
    first_non_null_by,
    money,
    parse_score,
    rounded_ratio,
    utc_wallclock,
)
from orderlens.operators.quality import UNKNOWN, fill_unknown
from orderlens.operators.relational import broadcast_if_small
from orderlens.sources.catalog import Tables

NUMERIC_FEATURES: list[str] = [
    "payment_value_total",
    "payment_value_avg",
    "payment_installments_max",
    "payment_count",
    "item_count",
    "distinct_product_count",
    "distinct_seller_count",
    "price_total",
    "price_avg",
    "freight_value_total",
    "freight_value_avg",
    "freight_ratio",
    "product_name_lenght_avg",
    "product_description_lenght_avg",
    "product_photos_qty_avg",
    "product_weight_g_avg",
    "product_volume_cm3_avg",
    "delivery_days",
    "estimated_delivery_days",
    "delivery_delay_days",
    "approval_hours",
    "is_late_delivery",
    "has_delivery_info",
    "same_customer_seller_state",
    "purchase_year",
    "purchase_month",
    "purchase_dayofweek",
]

CATEGORICAL_FEATURES: list[str] = [
    "order_status",
    "payment_type",
    "customer_state",
    "seller_state",
    "product_category_name_english",
]

SATISFIED_AT = 4.0


def _mean_money(c: str) -> Column:
    """Exact sum of a money column divided by its non-NULL count, as a double."""
    return F.try_divide(money_total(c), F.count(c))


def money_total(c: str) -> Column:
    return F.sum(money(c)).cast("double")


def payment_features(payments: DataFrame) -> DataFrame:
    """One row per order in the payments: totals, mean, largest instalments, rows, first type."""
    return payments.groupBy("order_id").agg(
        money_total("payment_value").alias("payment_value_total"),
        _mean_money("payment_value").alias("payment_value_avg"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.count(F.lit(1)).alias("payment_count"),
        first_non_null_by("payment_type", "payment_sequential").alias("payment_type"),
    )


def enrich_items(t: Tables) -> DataFrame:
    """Every item row with its product measures, English category, seller state and volume."""
    items = t["order_items"].select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    # The translation has one row per category name, so it is broadcast to the products (after a
    # size check); items then join products on product_id and never shuffle on the few, skewed
    # category names.
    translation = broadcast_if_small(t["category_translation"])
    products = t["products"].join(translation, "product_category_name", "left")
    sellers = t["sellers"].select("seller_id", "seller_state")
    joined = items.join(products, "product_id", "left").join(sellers, "seller_id", "left")
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    return joined.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "product_category_name",
        "product_category_name_english",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        volume.alias("product_volume_cm3"),
        "seller_state",
    )


def item_features(enriched: DataFrame) -> DataFrame:
    """One row per order of enriched items: counts, money totals and means, product means."""
    g = enriched.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        # an order has few items, so small sets are cheaper than a second grouping per distinct count
        F.size(F.collect_set("product_id")).cast("long").alias("distinct_product_count"),
        F.size(F.collect_set("seller_id")).cast("long").alias("distinct_seller_count"),
        money_total("price").alias("price_total"),
        _mean_money("price").alias("price_avg"),
        money_total("freight_value").alias("freight_value_total"),
        _mean_money("freight_value").alias("freight_value_avg"),
        F.avg("product_name_lenght").alias("product_name_lenght_avg"),
        F.avg("product_description_lenght").alias("product_description_lenght_avg"),
        F.avg("product_photos_qty").alias("product_photos_qty_avg"),
        F.avg("product_weight_g").alias("product_weight_g_avg"),
        F.avg("product_volume_cm3").alias("product_volume_cm3_avg"),
        first_non_null_by("product_category_name_english", "order_item_id").alias("product_category_name_english"),
        first_non_null_by("seller_state", "order_item_id").alias("seller_state"),
    )
    ratio = F.when(F.col("price_total") > 0, F.col("freight_value_total") / F.col("price_total"))
    return g.withColumn("freight_ratio", ratio)


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Mean parsed score per reviewed order, unrounded; NULL when no score parses."""
    s = parse_score("review_score")
    return reviews.groupBy("order_id").agg(F.try_divide(F.sum(s), F.count(s)).alias("review_score"))


def review_score_distribution(scores: DataFrame) -> DataFrame:
    """Reviewed orders per mean score, ascending with NULL first."""
    return (
        scores.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.asc_nulls_first("review_score"))
    )


def delivery_columns() -> dict[str, Column]:
    """The six delivery and approval features as expressions over order_headers columns."""
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    late = F.when(delivered.isNotNull() & estimate.isNotNull(), F.when(delivered > estimate, 1.0).otherwise(0.0))
    return {
        "delivery_days": day_diff(delivered, purchase).cast("double"),
        "estimated_delivery_days": day_diff(estimate, purchase).cast("double"),
        "delivery_delay_days": day_diff(delivered, estimate).cast("double"),
        "approval_hours": (F.unix_micros(approved) - F.unix_micros(purchase)) / F.lit(3_600_000_000.0),
        "is_late_delivery": late,
        "has_delivery_info": F.when(delivered.isNotNull(), 1.0).otherwise(0.0),
    }


def calendar_columns() -> dict[str, Column]:
    """Purchase year, month and day of week (Sunday 1) in UTC, as doubles."""
    wall = utc_wallclock("order_purchase_timestamp")
    return {
        "purchase_year": F.year(wall).cast("double"),
        "purchase_month": F.month(wall).cast("double"),
        "purchase_dayofweek": F.dayofweek(wall).cast("double"),
    }


def delivery_features(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *[c.alias(n) for n, c in delivery_columns().items()])


def calendar_features(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", *[c.alias(n) for n, c in calendar_columns().items()])


def _with_features(t: Tables, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The 27 numeric and 5 categorical features of those orders that ``choose`` keeps.

    Orders without payments or items keep their row with NULL features; orders without a
    customer keep theirs with a NULL state. ``choose`` joins on order_id and may add columns.
    """
    orders = t["order_headers"]
    base = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[c.alias(n) for n, c in delivery_columns().items()],
        *[c.alias(n) for n, c in calendar_columns().items()],
    )
    customers = t["customers"].select("customer_id", "customer_state")
    # The customer join comes first; the three joins on order_id then share one partitioning,
    # since each roll-up is already hash-partitioned on order_id by its own aggregation.
    joined = (
        choose(base.join(customers, "customer_id", "left"))
        .join(payment_features(t["order_payments"]), "order_id", "left")
        .join(item_features(enrich_items(t)), "order_id", "left")
    )
    same_state = F.when(
        F.col("customer_state").isNotNull()
        & F.col("seller_state").isNotNull()
        & (F.col("customer_state") == F.col("seller_state")),
        1.0,
    ).otherwise(0.0)
    joined = joined.withColumn("same_customer_seller_state", same_state)
    return fill_unknown(joined, CATEGORICAL_FEATURES, UNKNOWN)


def build_order_features(t: Tables, satisfied_at: float = SATISFIED_AT) -> DataFrame:
    """One row per reviewed order: label, 27 numeric and 5 categorical features.

    Delivery outcomes are features, so the model explains satisfaction after delivery rather than
    predicting it at purchase time.
    """
    scores = order_review_scores(t["order_reviews"])
    rows = _with_features(t, lambda orders: orders.join(scores, "order_id"))
    label = F.when(F.col("review_score") >= satisfied_at, 1.0).otherwise(0.0)
    return rows.withColumn("label", label).select(
        "order_id",
        F.col("review_score").cast("double"),
        "label",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *CATEGORICAL_FEATURES,
    )


def unreviewed_order_features(t: Tables) -> DataFrame:
    """The same features, by the same rules, of every order that has no review row."""
    reviewed = t["order_reviews"].select("order_id")
    rows = _with_features(t, lambda orders: orders.join(reviewed, "order_id", "left_anti"))
    return rows.select("order_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES], *CATEGORICAL_FEATURES)


def every_order_features(t: Tables) -> DataFrame:
    """The same features, by the same rules, of every order."""
    rows = _with_features(t, lambda orders: orders)
    return rows.select("order_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)


def label_distribution(features: DataFrame) -> DataFrame:
    """Rows per label, their percent of all rows to 2 places, and a display name."""
    g = features.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    name = F.when(F.col("label") == 1.0, F.lit("Hài lòng")).when(F.col("label") == 0.0, F.lit("Chưa hài lòng"))
    return g.select(
        "label",
        "count",
        rounded_ratio("count", total, places=2, times=100).alias("percentage"),
        name.alias("label_name"),
    ).orderBy("label")
