"""Business reports over the batch order tables.

Every function takes the table mapping returned by ``load_order_tables`` and returns a lazy
DataFrame. Money is summed as exact two-place decimals and returned as doubles. Orders of every
status count unless a report says otherwise; repeated rows are never removed here.

Where a join only feeds a sum, the many side is pre-aggregated on the join key first, so the
shuffle carries one row per key instead of one per item or payment line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    day_diff,
    money,
    money_sum,
    parse_score,
    rounded_mean,
    rounded_ratio,
    utc_month,
    utc_wallclock,
)
from orderlens.operators.relational import (
    above_mean,
    broadcast_if_small,
    group_total,
    previous_value,
    top_n,
    top_n_per_group,
)
from orderlens.sources.catalog import Tables

DELIVERED = "delivered"


# ---------------------------------------------------------------- shared pieces


def payments_per_order(t: Tables) -> DataFrame:
    """order_id, paid: the exact sum of an order's payment rows (repeats counted)."""
    return t["order_payments"].groupBy("order_id").agg(money_sum("payment_value").alias("paid"))


def spend_per_person(t: Tables) -> DataFrame:
    """customer_unique_id, spend: exact payments over all of a person's customer records."""
    orders = t["order_headers"].select("order_id", "customer_id")
    customers = t["customers"].select("customer_id", "customer_unique_id")
    return (
        payments_per_order(t)
        .join(orders, "order_id")
        .join(customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("paid").alias("spend"))
    )


def delivered_orders(t: Tables) -> DataFrame:
    """Orders whose status is exactly ``delivered`` with delivery and estimate timestamps."""
    o = t["order_headers"]
    return o.where(
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )


def is_late(delivered: str = "order_delivered_customer_date",
            estimate: str = "order_estimated_delivery_date"):
    """Delivered strictly after the estimated timestamp (later on the estimated day is late)."""
    return F.col(delivered) > F.col(estimate)


def review_score_rows(t: Tables) -> DataFrame:
    """order_id, review_id, score: every review row with its parsed score."""
    return t["order_reviews"].select("order_id", "review_id", parse_score("review_score").alias("score"))


def review_scores_per_order(t: Tables) -> DataFrame:
    """order_id, score_sum, score_n, review_rows: a pre-aggregate that sums exactly to any level."""
    return (
        review_score_rows(t)
        .groupBy("order_id")
        .agg(
            F.sum("score").alias("score_sum"),
            F.count("score").alias("score_n"),
            F.count(F.lit(1)).alias("review_rows"),
        )
    )


def speed_band(days, fast: int = 5, normal: int = 10, unknown: str | None = None):
    """Fast up to ``fast`` days (negatives too), Normal up to ``normal``, else Slow."""
    band = (
        F.when(days <= fast, F.lit("Fast"))
        .when(days <= normal, F.lit("Normal"))
        .when(days.isNotNull(), F.lit("Slow"))
    )
    return band.otherwise(F.lit(unknown)) if unknown is not None else band


# ---------------------------------------------------------------- revenue over time


def monthly_revenue(t: Tables) -> DataFrame:
    """Payments per purchase month (UTC yyyy-MM) and the change from the previous month present."""
    orders = t["order_headers"].select("order_id", utc_month("order_purchase_timestamp").alias("month"))
    monthly = (
        payments_per_order(t)
        .join(orders, "order_id")
        .groupBy("month")
        .agg(F.sum("paid").cast("double").alias("revenue"))
    )
    return monthly.select(
        "month",
        "revenue",
        (F.col("revenue") - previous_value("revenue", ["month"])).alias("revenue_growth"),
    ).orderBy("month")


def quarterly_growth(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Payments of ``status`` orders by purchase quarter, with change and percent change."""
    wall = utc_wallclock("order_purchase_timestamp")
    orders = t["order_headers"].where(F.col("order_status") == status).select(
        "order_id", F.year(wall).alias("year"), F.quarter(wall).alias("quarter")
    )
    q = (
        payments_per_order(t)
        .join(orders, "order_id")
        .groupBy("year", "quarter")
        .agg(F.round(F.sum("paid"), 2).alias("rev"))
    )
    prev = previous_value("rev", ["year", "quarter"])
    q = q.withColumn("prev", prev)
    change = F.col("rev") - F.col("prev")
    return q.select(
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        F.col("rev").cast("double").alias("revenue"),
        F.col("prev").cast("double").alias("previous_revenue"),
        F.round(change, 2).cast("double").alias("growth"),
        rounded_ratio(change, F.col("prev"), places=2, times=100, scale=2).alias("growth_rate_percent"),
    ).orderBy("year", "quarter")


def product_monthly_growth(t: Tables) -> DataFrame:
    """Item revenue per product and purchase month, with change from its previous month present."""
    orders = t["order_headers"].select("order_id", utc_month("order_purchase_timestamp").alias("month"))
    pm = (
        t["order_items"]
        .select("order_id", "product_id", "price")
        .join(orders, "order_id")
        .groupBy("product_id", "month")
        .agg(money_sum("price").cast("double").alias("revenue"))
    )
    return pm.select(
        "product_id",
        "month",
        "revenue",
        (F.col("revenue") - previous_value("revenue", ["month"], ["product_id"])).alias("growth"),
    )


def category_monthly_revenue(t: Tables) -> DataFrame:
    """Item revenue per English category and purchase month, with its share of the month."""
    orders = t["order_headers"].select("order_id", utc_month("order_purchase_timestamp").alias("month"))
    # Items meet orders once, then shrink to one row per product and month before the category
    # join, so the large side is shuffled a single time.
    per_product = (
        t["order_items"]
        .select("order_id", "product_id", "price")
        .join(orders, "order_id")
        .groupBy("product_id", "month")
        .agg(money_sum("price").alias("rev"))
    )
    cm = (
        per_product.join(_translated_products(t), "product_id")
        .groupBy("product_category_name_english", "month")
        .agg(F.sum("rev").alias("rev"))
    )
    return cm.select(
        "product_category_name_english",
        "month",
        F.col("rev").cast("double").alias("revenue"),
        rounded_ratio("rev", group_total("rev", ["month"]), places=2, times=100, scale=2).alias("month_share"),
    )


def monthly_status_mix(t: Tables) -> DataFrame:
    """Orders per purchase month and exact status text, with the status's share of the month."""
    mix = (
        t["order_headers"]
        .groupBy(utc_month("order_purchase_timestamp").alias("month"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return mix.select(
        "month",
        "order_status",
        "orders",
        rounded_ratio("orders", group_total("orders", ["month"]), places=2, times=100).alias("month_share"),
    )


# ---------------------------------------------------------------- categories and sellers


def _translated_products(t: Tables) -> DataFrame:
    """product_id, product_category_name_english for products whose category has a translation."""
    products = t["products"].select("product_id", "product_category_name").where(
        F.col("product_category_name").isNotNull()
    )
    # One row per category name: broadcast after a size check, so products do not shuffle on the
    # few, skewed category names.
    return products.join(broadcast_if_small(t["category_translation"]), "product_category_name").select(
        "product_id", "product_category_name_english"
    )


def category_revenue_share(t: Tables) -> DataFrame:
    """Item price per English category and its percent of the translated total."""
    per_product = t["order_items"].groupBy("product_id").agg(money_sum("price").alias("rev"))
    cat = (
        per_product.join(_translated_products(t), "product_id")
        .groupBy("product_category_name_english")
        .agg(F.sum("rev").alias("rev"))
    )
    return cat.select(
        "product_category_name_english",
        F.col("rev").cast("double").alias("revenue"),
        rounded_ratio("rev", group_total("rev"), places=2, times=100, scale=2).alias("revenue_percentage"),
    ).orderBy(F.desc("revenue"))


def seller_revenue(t: Tables) -> DataFrame:
    """seller_id, rev: exact item price per seller (repeats counted)."""
    return t["order_items"].groupBy("seller_id").agg(money_sum("price").alias("rev"))


def top_sellers_by_state(t: Tables, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue sellers of each seller state, ties by seller_id."""
    s = seller_revenue(t).join(t["sellers"].select("seller_id", "seller_state"), "seller_id")
    ranked = top_n_per_group(s, ["seller_state"], [F.desc("rev"), F.asc("seller_id")], n)
    return ranked.select(
        "seller_state",
        "seller_id",
        F.col("rev").cast("double").alias("revenue"),
        F.col("ranking").cast("int"),
    )


def high_revenue_low_rating_sellers(
    t: Tables, max_avg_review: float = 4, min_reviews: int = 10
) -> DataFrame:
    """Sellers above the mean revenue on reviewed orders with a low rounded score and enough reviews.

    An order's item sum repeats once per joined review row, as the report has always counted it.
    """
    per_order = (
        t["order_items"].groupBy("seller_id", "order_id").agg(money_sum("price").alias("order_rev"))
    )
    joined = per_order.join(review_score_rows(t), "order_id")
    sellers = joined.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.round(F.sum("order_rev"), 2).alias("rev"),
        F.count_distinct("review_id").alias("review_count"),
        rounded_mean(F.sum("score"), F.count("score")).alias("avg_review"),
    )
    kept = above_mean(sellers, "rev").where(
        (F.col("avg_review") < max_avg_review) & (F.col("review_count") >= min_reviews)
    )
    return kept.select(
        "seller_id",
        "order_count",
        F.col("rev").cast("double").alias("revenue"),
        "review_count",
        "avg_review",
    ).orderBy(F.desc("revenue"))


def seller_scorecard(t: Tables) -> DataFrame:
    """One row per selling seller: revenue, volume, late-delivery rate and mean review score."""
    per_order = t["order_items"].groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("price").alias("rev")
    )
    o = t["order_headers"]
    delivered = (
        (F.col("order_status") == DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    outcome = o.select(
        "order_id",
        delivered.cast("int").alias("delivered"),
        (delivered & is_late()).cast("int").alias("late"),
    )
    joined = per_order.join(outcome, "order_id", "left").join(review_scores_per_order(t), "order_id", "left")
    card = joined.groupBy("seller_id").agg(
        F.sum("rows").alias("item_rows"),
        F.sum("rev").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("delivered"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("late_orders"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
    )
    card = card.join(t["sellers"].select("seller_id", "seller_state"), "seller_id", "left")
    return card.select(
        "seller_id",
        "seller_state",
        "item_rows",
        "revenue",
        "order_count",
        "delivered_orders",
        "late_orders",
        rounded_ratio("late_orders", "delivered_orders", places=2, times=100).alias("late_rate"),
        rounded_mean("score_sum", "score_n").alias("avg_review"),
    )


# ---------------------------------------------------------------- customers


def above_average_customers(t: Tables) -> DataFrame:
    """People whose total payments are strictly above the mean total of paying people."""
    spend = spend_per_person(t)
    return above_mean(spend, "spend").select(
        "customer_unique_id", F.col("spend").cast("double").alias("total_spending")
    )


def customer_tiers(t: Tables, vip: float = 1000, regular: float = 500) -> DataFrame:
    """VIP from ``vip``, Regular from ``regular``, otherwise Normal (NULL spend too)."""
    spend = spend_per_person(t)
    group = (
        F.when(F.col("spend") >= vip, F.lit("VIP"))
        .when(F.col("spend") >= regular, F.lit("Regular"))
        .otherwise(F.lit("Normal"))
    )
    return spend.select(
        "customer_unique_id",
        F.col("spend").cast("double").alias("spending"),
        group.alias("customer_group"),
    )


# ---------------------------------------------------------------- delivery and reviews


def late_delivery_by_state(t: Tables) -> DataFrame:
    """Share of delivered orders that arrived after their estimate, per customer state as stored."""
    o = delivered_orders(t).select("order_id", "customer_id", is_late().alias("late"))
    by_state = (
        o.join(t["customers"].select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_delivered_orders"),
            F.count_if("late").alias("late_orders"),
        )
    )
    return by_state.select(
        "customer_state",
        "total_delivered_orders",
        "late_orders",
        rounded_ratio("late_orders", "total_delivered_orders", places=2, times=100).alias("late_rate"),
    ).orderBy(F.desc("late_rate"))


def review_by_delivery_speed(t: Tables, fast: int = 5, normal: int = 10) -> DataFrame:
    """Mean score and review rows of delivered orders, banded by calendar days to delivery.

    An order with two review rows counts twice; orders without reviews drop out.
    """
    o = t["order_headers"].where(
        (F.col("order_status") == DELIVERED)
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    days = day_diff("order_delivered_customer_date", "order_purchase_timestamp")
    banded = o.select("order_id", speed_band(days, fast, normal).alias("delivery_group"))
    g = (
        banded.join(review_scores_per_order(t), "order_id")
        .groupBy("delivery_group")
        .agg(
            F.sum("score_sum").alias("s"),
            F.sum("score_n").alias("n"),
            F.sum("review_rows").alias("total_orders"),
        )
    )
    order = F.when(F.col("delivery_group") == "Fast", 1).when(F.col("delivery_group") == "Normal", 2).otherwise(3)
    return g.select(
        "delivery_group",
        rounded_mean("s", "n").alias("avg_review"),
        "total_orders",
    ).orderBy(order)


def state_delivery_review_summary(t: Tables) -> DataFrame:
    """Per customer state: delivered orders, mean days to delivery, late share and mean score."""
    o = delivered_orders(t).select(
        "order_id",
        "customer_id",
        day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("days"),
        is_late().alias("late"),
    )
    g = (
        o.join(t["customers"].select("customer_id", "customer_state"), "customer_id")
        .join(review_scores_per_order(t), "order_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.sum("days").alias("days_sum"),
            F.count("days").alias("days_n"),
            F.count_if("late").alias("late_n"),
            F.sum("score_sum").alias("s"),
            F.sum("score_n").alias("n"),
        )
    )
    return g.select(
        "customer_state",
        "delivered_orders",
        rounded_ratio("days_sum", "days_n", places=2).alias("avg_delivery_days"),
        rounded_ratio("late_n", "delivered_orders", places=2, times=100).alias("late_rate"),
        rounded_mean("s", "n").alias("avg_review"),
    )


def approx_monthly_unique_buyers(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Exact orders and HyperLogLog++ distinct buyers per purchase month.

    Each month keeps a fixed-size sketch, so memory does not grow with the buyers counted.
    """
    joined = t["order_headers"].select(
        "customer_id", utc_month("order_purchase_timestamp").alias("month")
    ).join(t["customers"].select("customer_id", "customer_unique_id"), "customer_id")
    g = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx"),
    )
    return g.select("month", "orders", F.least("approx", "orders").cast("bigint").alias("buyers"))


def approx_delivery_days_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of calendar days to delivery per customer state."""
    o = t["order_headers"].where(
        (F.col("order_status") == DELIVERED)
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select("customer_id", day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("days"))
    g = o.join(t["customers"].select("customer_id", "customer_state"), "customer_id").groupBy(
        "customer_state"
    ).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select(
        "customer_state",
        "delivered_orders",
        F.col("q")[0].cast("int").alias("p50_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


# ---------------------------------------------------------------- follow-up reports


def top_categories(share: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most revenue, ties by name."""
    return top_n(share, [F.desc("revenue"), F.asc("product_category_name_english")], n)


def top_customers(above: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` biggest spenders, ties by person id."""
    return top_n(above, [F.desc("total_spending"), F.asc("customer_unique_id")], n)


def tier_distribution(tiers: DataFrame) -> DataFrame:
    """People per spending tier and their share to one place."""
    g = tiers.groupBy("customer_group").agg(F.count(F.lit(1)).alias("customers"))
    return g.select(
        "customer_group",
        "customers",
        rounded_ratio("customers", group_total("customers"), places=1, times=100).alias("percentage"),
    )


def quarter_trend(quarters: DataFrame) -> DataFrame:
    """Quarters labelled like 2022-Q3 with revenue in millions to one place."""
    period = F.concat(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("-Q"), F.col("quarter").cast("string"))
    return quarters.select(
        period.alias("period"),
        "revenue",
        rounded_ratio(money("revenue"), F.lit(1_000_000), places=1, scale=2).alias("revenue_millions"),
    ).orderBy("period")


def top_product_trends(product_months: DataFrame, n: int = 5) -> DataFrame:
    """Every monthly row of the ``n`` products with the most total revenue, with a short label."""
    totals = product_months.groupBy("product_id").agg(F.sum(money("revenue")).alias("total"))
    best = top_n(totals, [F.desc("total"), F.asc("product_id")], n).select("product_id")
    # ``best`` holds at most n rows, so broadcasting it is bounded by the parameter.
    rows = product_months.join(F.broadcast(best), "product_id", "left_semi")
    return rows.select(
        "product_id", "month", "revenue", "growth", F.substring("product_id", 1, 8).alias("product_label")
    )
