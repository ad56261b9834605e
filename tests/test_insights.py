"""Rules of the buying reports that the sample tables barely exercise."""

import math

import pytest
from pyspark.sql import functions as F

from orderlens.plans import insights


def test_accents_count_alike_however_they_are_encoded(spark):
    """Made-up reviews; the accent is once part of the letter and once a mark after it."""
    rows = [("5", "Café", None), ("1", "café!", "CAFÉ cafe"), (None, None, "sem"), ("4", None, None)]
    reviews = spark.createDataFrame(rows, "review_score string, review_comment_title string, review_comment_message string")
    found = {tuple(r) for r in insights.review_words({"order_reviews": reviews}).collect()}
    assert found == {("café", 2, 1, 50.0), ("cafe", 1, 1, 100.0), ("sem", 1, 1, 100.0)}


@pytest.mark.parametrize("places,km", [((0, 0, 0, 90), 0.5), ((90, 10, -90, 50), 1.0), ((10, 20, 10, 20), 0.0), ((0, 0, 1, 0), 1 / 180)])
def test_distance_is_a_share_of_half_the_equator(spark, places, km):
    distance = insights.great_circle_km(*(F.lit(float(x)) for x in places))
    assert spark.range(1).select(distance).first()[0] == pytest.approx(km * math.pi * 6371)


def test_order_payments_that_do_not_match(spark):
    headers = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "order_id string")
    items = [("a", 1, 10.1, None), ("a", 1, 10.1, None), ("a", 2, 0.2, 0.1), ("b", 1, 5.0, 1.0), ("x", 1, 1.0, 1.0), ("d", 1, 1.0, 0.0)]
    payments = [("a", 1, 10.4), ("b", 1, 3.0), ("b", 2, 2.99), ("b", 2, 2.99), ("c", 1, 1.0), ("x", 1, 9.0)]
    tables = {
        "order_headers": headers,
        "order_items": spark.createDataFrame(items, "order_id string, order_item_id int, price double, freight_value double"),
        "order_payments": spark.createDataFrame(payments, "order_id string, payment_sequential int, payment_value double"),
    }
    found = {r.order_id: tuple(r)[1:] for r in insights.reconcile_order_payments(tables).collect()}
    assert found == {
        "a": (10.4, 10.4, 0.0, "matched"),
        "b": (6.0, 5.99, -0.01, "underpaid"),
        "c": (None, 1.0, None, "missing_items"),
        "d": (1.0, None, None, "missing_payment"),
        "x": (2.0, 9.0, 7.0, "missing_order"),
    }
