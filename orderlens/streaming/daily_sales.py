"""Daily sales over the order history and the live order topic together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import money, money_sum, utc_date
from orderlens.sources.catalog import Tables
from orderlens.streaming import events, runner


def collect_live_orders(raw: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Take in what is new on the live topic and return all live orders so far, one row per order id.

    ``folder`` keeps the stream's checkpoint and its log of orders. Calling this again with the same
    folder, after a stop or a failure, goes on where the last call ended: no order is lost, and one
    that a producer sent again changes nothing.
    """
    orders = events.dedupe_order_events(events.decode_order_events(raw))
    query = runner.publish_changes(orders, f"{folder}/orders", f"{folder}/checkpoint", trigger or {"availableNow": True})
    runner.await_all([query])
    return runner.read_latest_rows(raw.sparkSession, f"{folder}/orders", ["order_id"], orders.schema)


def unified_daily_sales(t: Tables, live: DataFrame) -> DataFrame:
    """Orders and revenue per purchase day (UTC) and payment type, no order counted twice.

    ``live`` has one row per order id. Orders that the history holds already count with their
    history values alone; live orders without a readable purchase time are left out.
    """
    headers = t["order_headers"].select("order_id", "order_purchase_timestamp")
    payments = t["order_payments"].groupBy("order_id", "payment_type").agg(money_sum("payment_value").alias("paid"))
    history = payments.join(headers, "order_id").select(
        utc_date("order_purchase_timestamp").alias("day"), "payment_type", "paid", F.lit(0).alias("live")
    )
    fresh = live.join(headers.select("order_id"), "order_id", "left_anti").select(
        utc_date(events.event_time()).alias("day"), "payment_type", money("payment_value").alias("paid"), F.lit(1).alias("live")
    )
    sales = history.union(fresh.where("day is not null")).groupBy("day", "payment_type")
    return sales.agg(
        F.count("*").alias("orders"),
        F.sum("live").alias("live_orders"),
        F.sum("paid").cast("double").alias("revenue"),
    )
