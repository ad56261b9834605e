"""The producer side of the order topic: checkout lines rolled up into order events, and their
serialisation as UTF-8 JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import utc_text
from orderlens.sources.schemas import ORDER_EVENT_FIELDS

# Exact line amounts: unit prices keep every printed digit before rounding the cart total.
LINE_DECIMAL = "decimal(38,10)"


def carts_to_order_events(cart_lines: DataFrame) -> DataFrame:
    """One order event per cart with at least one line of positive quantity.

    Product ids and categories of the kept lines are joined with ", " in line order (then
    product id), repeats kept, so a multi-item cart carries one comma-joined category.
    """
    kept = cart_lines.where(F.col("quantity") > 0)
    amount = F.col("unit_price").cast(LINE_DECIMAL) * F.col("quantity")
    carts = kept.groupBy("cart_id").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "product_id", "product_category_name"))).alias("lines"),
        F.sum(amount).alias("subtotal"),
        F.max("freight_value").alias("freight_value"),
        F.max("order_id").alias("order_id"),
        F.max("customer_id").alias("customer_id"),
        F.max("customer_city").alias("customer_city"),
        F.max("payment_type").alias("payment_type"),
        F.min("order_time").alias("order_time"),
    )
    price = F.round(F.col("subtotal"), 2)
    payment = F.round(price + F.col("freight_value").cast(LINE_DECIMAL), 2)
    return carts.select(
        "order_id",
        "customer_id",
        utc_text("order_time").alias("order_purchase_timestamp"),
        F.array_join(F.transform("lines", lambda x: x["product_id"]), ", ").alias("product_id"),
        F.array_join(F.transform("lines", lambda x: x["product_category_name"]), ", ").alias("product_category_name"),
        price.cast("double").alias("price"),
        F.col("freight_value").cast("double").alias("freight_value"),
        "payment_type",
        payment.cast("double").alias("payment_value"),
        "customer_city",
    )


def encode_order_events(events: DataFrame) -> DataFrame:
    """value: each event as one UTF-8 JSON object of the ten fields (NULL fields omitted)."""
    return events.select(F.to_json(F.struct(*ORDER_EVENT_FIELDS)).alias("value"))


def publish_order_events(messages: DataFrame, servers: str, topic: str = "orders_topic") -> None:
    """Send each message to the order topic with no message key.

    Needs the Spark Kafka connector on the classpath; the value is sent as UTF-8 bytes.
    """
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
