"""What orders say together: repeat buyers, joint purchases, shipping lanes, unpaid orders, review words.

Like the reports, every function takes the table mapping of ``load_order_tables`` and returns a lazy
DataFrame. Lists are only gathered where something other than the number of rows bounds them: months
per person, categories per order.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    day_diff,
    money,
    money_sum,
    parse_score,
    rounded_ratio,
    utc_wallclock,
)
from orderlens.operators.relational import broadcast_if_small
from orderlens.plans.reports import DELIVERED, is_late
from orderlens.sources.catalog import Tables

EARTH_RADIUS_KM = 6371.0
SATISFIED_AT = 4


def customer_cohort_retention(t: Tables) -> DataFrame:
    """People of each first-purchase month who buy again, per number of months since.

    A person is followed over all their customer records. Each person's purchases shrink to their
    distinct months before anything is shuffled, so a busy buyer costs no more than others.
    """
    orders = t["order_headers"].select("customer_id", "order_purchase_timestamp")
    people = t["customers"].select("customer_id", "customer_unique_id")
    wall = utc_wallclock("order_purchase_timestamp")
    month = (F.year(wall) * 12 + F.month(wall) - 1).alias("month")
    bought = orders.select("customer_id", month).join(people, "customer_id")
    months = bought.groupBy("customer_unique_id").agg(F.collect_set("month").alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month"))
    buyers = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count("*").alias("buyers"))
    # everyone of a cohort bought in its own month
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return buyers.withColumn("cohort_size", size).select(
        cohort.alias("cohort"),
        "months_since",
        "cohort_size",
        "buyers",
        rounded_ratio("buyers", "cohort_size", 2, times=100).alias("retention"),
    )


def categories_bought_together(t: Tables) -> DataFrame:
    """Pairs of categories that occur in the same order, and how far more often than by chance.

    Every order gives its category pairs, each category paired with itself, and one pair of NULLs; so
    one count per pair also holds the orders per category and the number of orders.
    """
    translated = t["category_translation"].select("product_category_name", "product_category_name_english")
    products = t["products"].select("product_id", "product_category_name")
    products = products.join(broadcast_if_small(translated), "product_category_name")
    items = t["order_items"].select("order_id", "product_id").join(products, "product_id")
    name = F.col("product_category_name_english")
    orders = items.where(name.isNotNull()).groupBy("order_id").agg(F.sort_array(F.collect_set(name)).alias("held"))
    pairs = F.expr(
        "array_append(flatten(transform(held, (a, i) -> transform(slice(held, i + 1, size(held)), b -> struct(a, b)))),"
        " struct(cast(null as string) as a, cast(null as string) as b))"
    )
    counts = orders.select(F.explode(pairs).alias("pair")).groupBy("pair.a", "pair.b").agg(F.count("*").alias("orders"))
    alone = F.when(F.col("a") == F.col("b"), F.col("orders"))
    n = F.max(F.when(F.col("a").isNull(), F.col("orders"))).over(Window.partitionBy())
    together = counts.select(
        F.col("a").alias("category_a"),
        F.col("b").alias("category_b"),
        F.max(alone).over(Window.partitionBy("a")).alias("orders_a"),
        F.max(alone).over(Window.partitionBy("b")).alias("orders_b"),
        F.col("orders").alias("orders_both"),
        n.alias("n"),
    ).where("category_a < category_b")
    lift = (F.col("orders_both") * F.col("n")) / (F.col("orders_a") * F.col("orders_b"))
    return together.withColumn("lift", lift).drop("n")


def zip_places(geolocation: DataFrame) -> DataFrame:
    """zip, lat, lng: the mean of each zip prefix's distinct coordinate pairs."""
    zip_code = F.col("geolocation_zip_code_prefix").alias("zip")
    pairs = geolocation.select(zip_code, "geolocation_lat", "geolocation_lng").distinct()
    return pairs.groupBy("zip").agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance of two places in degrees on a sphere, by the haversine formula."""
    half_lat, half_lng = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lng_a, lng_b)))
    share = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lng * half_lng
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(share > 1, 1.0).otherwise(share)))


def shipping_lanes(t: Tables) -> DataFrame:
    """Items, distance, freight, days to delivery and lateness per seller and customer state."""
    items = t["order_items"].select("order_id", "seller_id", "freight_value")
    orders = t["order_headers"].select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    places = zip_places(t["geolocation"])

    def located(rows: DataFrame, side: str) -> DataFrame:
        """id, state and place of sellers or customers; one row each, so items are joined once."""
        at = places.select(F.col("zip"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng"))
        rows = rows.select(f"{side}_id", f"{side}_state", F.col(f"{side}_zip_code_prefix").alias("zip"))
        return rows.join(at, "zip", "left").drop("zip")

    sold = items.join(broadcast_if_small(located(t["sellers"], "seller")), "seller_id")
    sold = sold.join(orders.join(located(t["customers"], "customer"), "customer_id"), "order_id")
    distance = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    arrived = (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    days = F.when(arrived, day_diff("order_delivered_customer_date", "order_purchase_timestamp"))
    g = sold.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("items"),
        F.count(distance).alias("located_items"),
        F.avg(distance).alias("avg_distance_km"),
        money_sum("freight_value").alias("freight"),
        F.count("freight_value").alias("freight_rows"),
        F.sum(days).alias("days"),
        F.count(days).alias("delivered"),
        F.count_if(arrived & is_late()).alias("late"),
    )
    return g.select(
        "seller_state",
        "customer_state",
        "items",
        "located_items",
        "avg_distance_km",
        rounded_ratio("freight", "freight_rows", 2, scale=2).alias("avg_freight"),
        rounded_ratio("days", "delivered", 2).alias("avg_delivery_days"),
        rounded_ratio("late", "delivered", 2, times=100).alias("late_rate"),
    )


def reconcile_order_payments(t: Tables) -> DataFrame:
    """Whether each order's payments cover its items and freight, over all three tables.

    Copies of an item or payment line count once. Lines are placed by order first, so removing
    copies, adding up and joining all work on one partitioning.
    """
    items = t["order_items"].select("order_id", "order_item_id", "price", "freight_value").repartition("order_id")
    charge = money("price") + F.coalesce(money("freight_value"), F.lit(0))
    lines = items.groupBy("order_id", "order_item_id").agg(F.max(charge).alias("amount"))
    charged = lines.groupBy("order_id").agg(F.sum("amount").alias("charged"))

    payments = t["order_payments"].select("order_id", "payment_sequential", "payment_value").repartition("order_id")
    paid = payments.groupBy("order_id", "payment_sequential").agg(F.max(money("payment_value")).alias("amount"))
    paid = paid.groupBy("order_id").agg(F.sum("amount").alias("paid"))

    known = t["order_headers"].select("order_id", F.lit(True).alias("known"))
    rows = known.join(charged, "order_id", "full").join(paid, "order_id", "full")
    difference = F.col("paid") - F.col("charged")
    result = (
        F.when(F.col("known").isNull(), "missing_order")
        .when(F.col("charged").isNull(), "missing_items")
        .when(F.col("paid").isNull(), "missing_payment")
        .when(difference == 0, "matched")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    amounts = {"charged": F.col("charged"), "paid": F.col("paid"), "difference": difference}
    return rows.select("order_id", *(c.cast("double").alias(n) for n, c in amounts.items()), result.alias("result"))


def _composed(words: pa.Array) -> pa.Array:
    """Each list of words with every letter and its accents as one character where there is one."""
    distinct = pc.dictionary_encode(words.flatten())
    composed = pa.array([unicodedata.normalize("NFC", w) for w in distinct.dictionary.to_pylist()], pa.string())
    composed = composed.take(distinct.indices)
    lengths = pc.fill_null(pc.list_value_length(words), 0)
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(lengths).cast(pa.int32())])
    return pa.ListArray.from_arrays(offsets, composed)


def review_words(t: Tables) -> DataFrame:
    """Per word of review titles and messages: reviews with it, and how many of them are dissatisfied.

    A word is a run of letters and combining marks, in lower case and composed form. Spark composes
    no accents itself, so reviews with characters outside ASCII pass through Arrow; others do not.
    """
    score = parse_score("review_score")
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    rows = t["order_reviews"].select(text.alias("text"), F.coalesce(score < SATISFIED_AT, F.lit(True)).alias("unhappy"))
    words = rows.select("text", "unhappy", F.regexp_extract_all("text", F.lit(r"([\p{L}\p{M}]+)")).alias("words"))
    is_ascii = F.octet_length("text") == F.char_length("text")
    compose = F.arrow_udf(_composed, "array<string>")
    accented = words.where(~is_ascii).select("unhappy", compose("words").alias("words"))
    per_review = words.where(is_ascii).select("unhappy", "words").union(accented)
    g = per_review.select("unhappy", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
    counted = g.agg(F.count("*").alias("reviews"), F.count_if("unhappy").alias("dissatisfied"))
    return counted.withColumn("dissatisfied_percentage", rounded_ratio("dissatisfied", "reviews", 2, times=100))
