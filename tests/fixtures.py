"""Small hand-made order tables with hand-worked answers.

Five orders cover: a person with two customer records, a cancelled order that still counts, a
delivery later on its estimated day, an order without a delivery date, a product without a
category and a category without a translation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import BATCH_TABLES


def ts(text: str | None):
    if text is None:
        return None
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; columns left out are NULL."""
    schema = BATCH_TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    customers = [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP"},
        {"customer_id": "c2", "customer_unique_id": "u1", "customer_state": "SP"},
        {"customer_id": "c3", "customer_unique_id": "u2", "customer_state": "RJ"},
        {"customer_id": "c4", "customer_unique_id": "u3", "customer_state": "RJ"},
        {"customer_id": "c5", "customer_unique_id": "u4", "customer_state": "MG"},
    ]
    orders = [
        ("o1", "c1", "delivered", "2020-01-10 10:00:00", "2020-01-10 11:30:00", "2020-01-15 09:00:00", "2020-01-20 00:00:00"),
        ("o2", "c2", "delivered", "2020-03-01 23:00:00", "2020-03-02 01:00:00", "2020-03-11 08:00:00", "2020-03-11 00:00:00"),
        ("o3", "c3", "delivered", "2020-07-01 12:00:00", None, "2020-07-12 12:00:00", "2020-07-20 00:00:00"),
        ("o4", "c4", "canceled", "2020-07-05 08:00:00", None, None, "2020-07-25 00:00:00"),
        ("o5", "c5", "delivered", "2020-07-06 08:00:00", "2020-07-06 09:00:00", None, "2020-07-26 00:00:00"),
    ]
    order_rows = [
        {
            "order_id": o,
            "customer_id": c,
            "order_status": s,
            "order_purchase_timestamp": ts(p),
            "order_approved_at": ts(a),
            "order_delivered_customer_date": ts(d),
            "order_estimated_delivery_date": ts(e),
        }
        for o, c, s, p, a, d, e in orders
    ]
    payments = [
        ("o1", 1, "credit_card", 3, 300.00),
        ("o1", 2, "voucher", 1, 100.00),
        ("o2", 1, "boleto", 1, 600.00),
        ("o3", 1, "credit_card", 2, 500.00),
        ("o4", 1, "voucher", 1, 499.99),
    ]
    payment_rows = [
        dict(zip(["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"], p))
        for p in payments
    ]
    items = [
        ("o1", 1, "p1", "s1", 150.00, 10.00),
        ("o1", 2, "p2", "s2", 200.00, 40.00),
        ("o2", 1, "p1", "s1", 550.00, 50.00),
        ("o3", 1, "p3", "s2", 500.00, 0.00),
        ("o4", 1, "p2", "s3", 0.00, 5.00),
    ]
    item_rows = [
        dict(zip(["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"], i)) for i in items
    ]
    reviews = [("r1", "o1", "5"), ("r2", "o2", "4"), ("r3", "o2", "3"), ("r4", "o3", "2"), ("r5", "o5", None)]
    review_rows = [dict(zip(["review_id", "order_id", "review_score"], r)) for r in reviews]
    products = [
        {"product_id": "p1", "product_category_name": "cat_a", "product_length_cm": 10.0, "product_height_cm": 10.0, "product_width_cm": 10.0},
        {"product_id": "p2", "product_category_name": "cat_b", "product_length_cm": 20.0, "product_height_cm": 10.0, "product_width_cm": 10.0},
        {"product_id": "p3"},
    ]
    sellers = [
        {"seller_id": "s1", "seller_state": "SP"},
        {"seller_id": "s2", "seller_state": "SP"},
        {"seller_id": "s3", "seller_state": "RJ"},
    ]
    translation = [
        {"product_category_name": "cat_a", "product_category_name_english": "alpha"},
        {"product_category_name": "cat_b", "product_category_name_english": "beta"},
    ]
    return {
        "customers": table(spark, "customers", customers),
        "order_headers": table(spark, "order_headers", order_rows),
        "order_payments": table(spark, "order_payments", payment_rows),
        "order_items": table(spark, "order_items", item_rows),
        "order_reviews": table(spark, "order_reviews", review_rows),
        "products": table(spark, "products", products),
        "sellers": table(spark, "sellers", sellers),
        "category_translation": table(spark, "category_translation", translation),
        "geolocation": table(spark, "geolocation", []),
    }
