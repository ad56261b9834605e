"""Plan shape: no Python UDFs, no cartesian products, pruned scans, pushed filters, and results
that do not depend on how the input is partitioned."""

import pytest

from orderlens import jobs
from orderlens.plans import reports
from orderlens.sources.catalog import load_order_tables

BATCH_JOBS = [
    "monthly_revenue",
    "category_revenue_share",
    "top_sellers_by_state",
    "above_average_customers",
    "customer_tiers",
    "quarterly_growth",
    "late_delivery_by_state",
    "review_by_delivery_speed",
    "high_revenue_low_rating_sellers",
    "product_monthly_growth",
    "category_monthly_revenue",
    "seller_scorecard",
    "state_delivery_review_summary",
    "profile_order_tables",
    "build_order_features",
    "one_hot_encode",
    "decode_order_events",
    "late_arrival_events",
    "carts_to_order_events",
    "quarantine_bad_reviews",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, (name, op)


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    text = plan_text(jobs.quarterly_growth(spark, sf0001))
    scan = [line for line in text.splitlines() if "order_headers" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<order_id:string,order_status:string,order_purchase_timestamp:timestamp>" in scan
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in scan


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    t = load_order_tables(spark, sf0001)
    shuffled = {k: v.repartition(5) for k, v in t.items()}
    for fn in [reports.monthly_revenue, reports.high_revenue_low_rating_sellers, reports.seller_scorecard]:
        assert sorted(map(tuple, fn(t).collect())) == sorted(map(tuple, fn(shuffled).collect()))


def test_translation_is_broadcast_only_after_a_size_check(spark, sf0001):
    from orderlens.operators.relational import broadcast_if_small, estimated_size_bytes

    t = load_order_tables(spark, sf0001)
    size = estimated_size_bytes(t["category_translation"])
    assert size is not None and size < 1024 * 1024
    hinted = plan_text(t["products"].join(broadcast_if_small(t["category_translation"]), "product_category_name"))
    assert "BroadcastHashJoin" in hinted
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = plan_text(t["products"].join(broadcast_if_small(t["category_translation"], limit_bytes=1), "product_category_name"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in big
