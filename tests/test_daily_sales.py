"""Daily sales of history and live topic: restarts and late history change no order's count."""

from orderlens.sources.catalog import load_order_tables
from orderlens.streaming.daily_sales import collect_live_orders, unified_daily_sales


def sales(tables, live):
    return sorted((tuple(r) for r in unified_daily_sales(tables, live).collect()), key=repr)


def test_history_replaces_live_values(spark):
    """Made-up orders: one in both sources, one with an unreadable time, one paid in two ways."""
    history = {
        "order_headers": spark.sql("select 'a' order_id, timestamp '2023-09-01 10:00:00' order_purchase_timestamp"),
        "order_payments": spark.sql("select * from values ('a', 'card', 1.1D), ('a', 'card', 2.2D), ('a', 'voucher', null), ('z', 'card', 5D) t(order_id, payment_type, payment_value)"),
    }
    live = spark.sql(
        "select * from values ('a', '2023-09-01 10:00:00', 'card', 99D), ('b', '2023-09-01 23:59:59', 'card', 0.3D),"
        " ('c', '2023-02-30 00:00:00', 'card', 7D), ('d', '2023-09-02 00:00:00', null, 4D)"
        " t(order_id, order_purchase_timestamp, payment_type, payment_value)"
    )
    found = {(str(r.day), r.payment_type): tuple(r)[2:] for r in unified_daily_sales(history, live).collect()}
    assert found == {
        ("2023-09-01", "card"): (2, 1, 3.6),
        ("2023-09-01", "voucher"): (1, 0, None),
        ("2023-09-02", None): (1, 1, 4.0),
    }
