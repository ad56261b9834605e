"""Declared schemas of the batch order tables, the live order event and the topic record.

Every column is nullable: no source column is guaranteed to be filled.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def _schema(spec: str) -> T.StructType:
    """A nullable schema from ``"name type, name type"`` using the simple types above."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# The nine batch tables, each column in its declared order.
BATCH_TABLES: dict[str, T.StructType] = {
    "customers": _schema(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, "
        "customer_city string, customer_state string"
    ),
    "order_headers": _schema(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp, order_approved_at timestamp, "
        "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
        "order_estimated_delivery_date timestamp"
    ),
    "order_items": _schema(
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp, price double, freight_value double"
    ),
    "order_payments": _schema(
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"
    ),
    "order_reviews": _schema(
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "products": _schema(
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "sellers": _schema(
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string"
    ),
    "category_translation": _schema(
        "product_category_name string, product_category_name_english string"
    ),
    "geolocation": _schema(
        "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
}

# Checkout lines of the live shop, the input of the order-event producer.
CART_LINES = _schema(
    "cart_id string, line_no int, order_id string, customer_id string, customer_city string, "
    "payment_type string, order_time timestamp, product_id string, product_category_name string, "
    "unit_price double, quantity int, freight_value double"
)

# One record of the order topic, as a Kafka source delivers it.
TOPIC_RECORD = _schema(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# The ten fields of one live order event (JSON), in their published order.
ORDER_EVENT = _schema(
    "order_id string, customer_id string, order_purchase_timestamp string, product_id string, "
    "product_category_name string, price double, freight_value double, payment_type string, "
    "payment_value double, customer_city string"
)

ORDER_EVENT_FIELDS: list[str] = ORDER_EVENT.fieldNames()
