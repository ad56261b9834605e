"""Reports and features on the five-order fixture, including sort orders and NULL rules."""

import pytest

from orderlens.models.split import class_weights
from orderlens.plans import features, reports
from tests.fixtures import golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_revenue_skips_gaps_and_counts_cancelled(t):
    assert rows(reports.monthly_revenue(t)) == [
        ("2020-01", 400.0, None),
        ("2020-03", 600.0, 200.0),
        ("2020-07", 999.99, pytest.approx(399.99)),
    ]


def test_category_share_excludes_missing_category(t):
    assert rows(reports.category_revenue_share(t)) == [("alpha", 700.0, 77.78), ("beta", 200.0, 22.22)]


def test_top_sellers_tie_broken_by_id(t):
    got = sorted(rows(reports.top_sellers_by_state(t)))
    assert got == [("RJ", "s3", 0.0, 1), ("SP", "s1", 700.0, 1), ("SP", "s2", 700.0, 2)]


def test_above_average_joins_two_records_of_one_person(t):
    assert rows(reports.above_average_customers(t)) == [("u1", 1000.0)]


def test_customer_tiers_inclusive_bounds(t):
    got = sorted(rows(reports.customer_tiers(t)))
    assert got == [("u1", 1000.0, "VIP"), ("u2", 500.0, "Regular"), ("u3", 499.99, "Normal")]


def test_quarterly_growth_delivered_only(t):
    assert rows(reports.quarterly_growth(t)) == [
        (2020, 1, 1000.0, None, None, None),
        (2020, 3, 500.0, 1000.0, -500.0, -50.0),
    ]


def test_late_delivery_same_day_is_late(t):
    assert rows(reports.late_delivery_by_state(t)) == [("SP", 2, 1, 50.0), ("RJ", 1, 0, 0.0)]


def test_review_bands_count_review_rows(t):
    assert rows(reports.review_by_delivery_speed(t)) == [("Fast", 5.0, 1), ("Normal", 3.5, 2), ("Slow", 2.0, 1)]


def test_low_rating_sellers_double_counts_two_reviews(t):
    assert rows(reports.high_revenue_low_rating_sellers(t)) == []
    loose = reports.high_revenue_low_rating_sellers(t, max_avg_review=4.5, min_reviews=1)
    assert rows(loose) == [("s1", 2, 1250.0, 3, 4.0)]


def test_product_growth_restarts_per_product(t):
    got = sorted(rows(reports.product_monthly_growth(t)))
    assert got == [
        ("p1", "2020-01", 150.0, None),
        ("p1", "2020-03", 550.0, 400.0),
        ("p2", "2020-01", 200.0, None),
        ("p2", "2020-07", 0.0, -200.0),
        ("p3", "2020-07", 500.0, None),
    ]


def test_item_features_volume_and_zero_price(t):
    f = {r["order_id"]: r for r in features.item_features(features.enrich_items(t)).collect()}
    assert f["o1"]["item_count"] == 2
    assert f["o1"]["product_volume_cm3_avg"] == 1500.0
    assert f["o1"]["freight_ratio"] == pytest.approx(50 / 350)
    assert f["o1"]["product_category_name_english"] == "alpha"
    assert f["o4"]["freight_ratio"] is None


def test_order_features_labels_and_fills(t):
    f = {r["order_id"]: r for r in features.build_order_features(t).collect()}
    assert sorted(f) == ["o1", "o2", "o3", "o5"]
    assert [f[o]["label"] for o in ["o1", "o2", "o3", "o5"]] == [1.0, 0.0, 0.0, 0.0]
    assert f["o2"]["review_score"] == 3.5
    assert f["o2"]["is_late_delivery"] == 1.0
    assert f["o2"]["delivery_delay_days"] == 0.0
    assert f["o2"]["approval_hours"] == 2.0
    assert f["o5"]["is_late_delivery"] is None
    assert f["o5"]["same_customer_seller_state"] == 0.0
    assert f["o5"]["payment_type"] == "Unknown"
    assert len(features.build_order_features(t).columns) == 35


def test_class_weights_balance_the_labels(t):
    w = {r["label"]: r["class_weight"] for r in class_weights(features.build_order_features(t)).collect()}
    assert w[1.0] == pytest.approx(2.0)
    assert w[0.0] == pytest.approx(2 / 3)


def test_follow_up_reports(t):
    tiers = reports.tier_distribution(reports.customer_tiers(t))
    assert sorted(rows(tiers)) == [("Normal", 1, 33.3), ("Regular", 1, 33.3), ("VIP", 1, 33.3)]
    trend = rows(reports.quarter_trend(reports.quarterly_growth(t)))
    assert trend == [("2020-Q1", 1000.0, 0.0), ("2020-Q3", 500.0, 0.0)]
    top = rows(reports.top_product_trends(reports.product_monthly_growth(t), n=1))
    assert sorted(r[0] for r in top) == ["p1", "p1"]
    assert {r[4] for r in top} == {"p1"}
