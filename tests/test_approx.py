"""Approximate queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.columns import day_diff, utc_month
from orderlens.sources.catalog import load_order_tables


def test_distinct_buyers_within_five_percent(spark, sf001):
    t = load_order_tables(spark, sf001, names=["order_headers", "customers"])
    joined = t["order_headers"].join(t["customers"], "customer_id")
    exact = dict(
        joined.groupBy(utc_month("order_purchase_timestamp").alias("m"))
        .agg(F.count_distinct("customer_unique_id"))
        .collect()
    )
    got = {r["month"]: r for r in jobs.approx_monthly_unique_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month]["buyers"] - n) <= 0.05 * n
        assert got[month]["buyers"] <= got[month]["orders"]


def test_delivery_quantiles_are_observed_values_near_the_rank(spark, sf001):
    t = load_order_tables(spark, sf001, names=["order_headers", "customers"])
    o = t["order_headers"].where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    )
    days = o.join(t["customers"], "customer_id").select(
        "customer_state", day_diff("order_delivered_customer_date", "order_purchase_timestamp").alias("d")
    )
    values: dict = {}
    for r in days.collect():
        values.setdefault(r["customer_state"], []).append(r["d"])
    got = {r["customer_state"]: r for r in jobs.approx_delivery_days_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[state]
        assert row["delivered_orders"] == n
        assert row["p50_days"] <= row["p90_days"]
        for q, key in [(0.5, "p50_days"), (0.9, "p90_days")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == row[key]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
