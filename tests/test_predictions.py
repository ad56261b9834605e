"""Forecasts, customer segments, lateness risk and model drivers keep their promises."""

import math

import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.models import drivers, segments
from orderlens.models.evaluation import roc_auc
from orderlens.models.lateness import predict_late_deliveries
from orderlens.plans.forecast import forecast_category_revenue
from orderlens.plans.reports import category_monthly_revenue
from orderlens.sources.catalog import load_order_tables

CATEGORY = "product_category_name_english"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_forecast_rests_on_earlier_months_only(spark, sf001):
    t = load_order_tables(spark, sf001, names=["order_headers", "order_items", "products", "category_translation"])
    found = forecast_category_revenue(t).toPandas()
    known = category_monthly_revenue(t).toPandas().set_index([CATEGORY, "month"]).revenue
    months = sorted(found.month.unique())
    assert len(months) == 6 and months[2] == max(month for _, month in known.index)
    assert set(found.groupby(CATEGORY).size()) == {6}
    trial = found[found.month <= months[2]]
    assert [known.get((r[CATEGORY], r.month), 0.0) for _, r in trial.iterrows()] == list(trial.revenue)
    assert found[found.month > months[2]].revenue.isna().all()
    assert (found.forecast >= 0).all()

    late = t["order_headers"].where(F.date_format("order_purchase_timestamp", "yyyy-MM") >= months[0]).select("order_id")
    dearer = t["order_items"].join(late.withColumn("late", F.lit(7)), "order_id", "left")
    dearer = dearer.withColumn("price", F.col("price") * F.coalesce("late", F.lit(1))).drop("late")
    changed = forecast_category_revenue({**t, "order_items": dearer}).toPandas()
    before, after = (x[x.month <= months[2]].set_index([CATEGORY, "month"]).sort_index() for x in (found, changed))
    assert list(before.forecast) == list(after.forecast)
    assert after.revenue.sum() > 6 * before.revenue.sum()


def test_forecast_follows_the_season(spark):
    """Made-up sales of two years: every December sells ten times as much, and the second year twice the first."""
    sold = [(f"{y}-{m:02d}", 100.0 * (1 + (y == 2022)) * (10 if m == 12 else 1)) for y in (2021, 2022) for m in range(1, 13)]
    sold = [(i, month, price) for i, (month, price) in enumerate(sold) if month <= "2022-11"]
    orders = spark.createDataFrame(sold, "order_id int, month string, price double").withColumn("product_id", F.lit("p"))
    tables = {
        "order_headers": orders.select("order_id", F.to_timestamp(F.concat("month", F.lit("-15"))).alias("order_purchase_timestamp")),
        "order_items": orders.select("order_id", "product_id", "price"),
        "products": spark.sql("select 'p' product_id, 'c' product_category_name"),
        "category_translation": spark.sql(f"select 'c' product_category_name, 'toys' {CATEGORY}"),
    }
    found = {r.month: (r.revenue, r.forecast) for r in forecast_category_revenue(tables).collect()}
    assert found["2022-10"] == (200.0, pytest.approx(200.0))
    assert found["2022-12"] == (None, pytest.approx(2000.0))


def test_everyone_is_in_the_nearest_segment(spark, sf001):
    t = load_order_tables(spark, sf001, names=["customers", "order_headers", "order_payments"])
    found = segments.segment_customers(t)
    spending = {r.customer_unique_id: r.spending for r in found.collect()}
    assert spending == {r.customer_unique_id: r.spending for r in jobs.customer_tiers(spark, sf001).collect()}
    people = found.toPandas()
    figures = people[segments.FIGURES].astype(float).clip(lower=0).map(math.log1p)
    figures = (figures - figures.mean()) / figures.std(ddof=0)
    centres = figures.groupby(people.segment).mean()
    assert list(centres.index) == [1, 2, 3, 4]
    distance = pd.DataFrame({s: ((figures - c) ** 2).sum(axis=1) for s, c in centres.iterrows()})
    own = sum(distance[s].where(people.segment == s, 0) for s in distance)
    assert (own <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    assert own.sum() < 0.5 * (figures**2).sum().sum()
    assert people.groupby("segment").spending.mean().is_monotonic_decreasing


def test_lateness_is_predicted_from_the_purchase_alone(spark, sf001):
    names = ["customers", "order_headers", "order_items", "order_payments", "products", "sellers", "category_translation"]
    t = load_order_tables(spark, sf001, names=names)
    found = predict_late_deliveries(t).persist()
    assert found.where("late_probability is null or late_probability not between 0 and 1").isEmpty()
    assert found.where("(split = 'open') <> (is_late is null)").isEmpty()
    assert roc_auc(found.where("split = 'test'"), "late_probability", "is_late").first()[0] > 0.7

    # What happens to the open orders after their purchase changes nothing about them.
    still_open = found.where("split = 'open'").select("order_id", F.lit(True).alias("open"))
    headers = t["order_headers"].join(still_open, "order_id", "left")
    headers = headers.withColumns({
        "order_status": F.when(F.col("open"), "Shipped").otherwise(F.col("order_status")),
        "order_approved_at": F.when(~F.coalesce("open", F.lit(False)), F.col("order_approved_at")),
    }).drop("open")
    assert rows(predict_late_deliveries({**t, "order_headers": headers})) == rows(found)
    found.unpersist()


def test_only_what_the_model_uses_is_a_driver(spark):
    made_up = spark.range(3000).select(
        F.col("id").cast("string").alias("order_id"),
        (F.col("id") % 2).cast("double").alias("label"),
        ((F.col("id") % 2) + F.rand(1)).alias("telling"),
        F.rand(2).alias("noise"),
        F.col("id").cast("double").alias("unused"),
    )
    stages = [VectorAssembler(inputCols=["telling", "noise"], outputCol="features"), LogisticRegression()]
    model = Pipeline(stages=stages).fit(made_up)
    inputs = ["noise", "telling", "unused"]
    found = drivers.satisfaction_drivers(model, made_up, inputs).collect()
    by_name = {r.feature: r for r in found}
    assert found[0].feature == "telling" and abs(found[0].shuffled_roc_auc - 0.5) < 0.05
    assert by_name["unused"].importance == 0.0 and abs(by_name["noise"].importance) < 0.02
    assert found == drivers.satisfaction_drivers(model, made_up.repartition(5), inputs).collect()


def test_values_that_stay_the_same_are_not_scored_again(spark):
    made_up = spark.range(1000).select(
        F.col("id").cast("string").alias("order_id"),
        (F.col("id") % 2).cast("double").alias("label"),
        ((F.col("id") % 2) + F.rand(1)).alias("telling"),
        F.lit(3.0).alias("constant"),
        F.lit(None).cast("double").alias("missing"),
    )
    fitted = Pipeline(stages=[VectorAssembler(inputCols=["telling", "constant"], outputCol="features"), LogisticRegression()]).fit(made_up)
    scored = []

    class Counting:
        def transform(self, rows):
            scored.append(rows.count())
            return fitted.transform(rows)

    found = {r.feature: r for r in drivers.satisfaction_drivers(Counting(), made_up, ["telling", "constant", "missing"]).collect()}
    assert len(scored) == 1 and 1900 < scored[0] <= 2000
    assert set(found) == {"telling", "constant", "missing"}
    assert found["constant"].importance == found["missing"].importance == 0.0 < found["telling"].importance


def test_every_row_is_lent_once(spark, monkeypatch):
    monkeypatch.setattr(drivers, "GROUP_ROWS", 50)
    some = spark.range(1000).select(F.col("id").alias("order_id"), F.col("id").alias("value"))
    pairs = drivers.with_strangers(some, ["value"])
    assert sorted(r[0] for r in pairs.select("stranger.value").collect()) == list(range(1000))
    assert pairs.where("value = stranger.value").count() < 60


def test_areas_by_group_equal_areas_of_the_groups(spark):
    scores = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("part"),
        (F.rand(5) < 0.4).cast("double").alias("label"),
        F.round(F.rand(6), 2).alias("score"),
    ).persist()
    apart = {p: roc_auc(scores.where(F.col("part") == p), "score").first()[0] for p in "ab"}
    assert dict(map(tuple, roc_auc(scores, "score", by=["part"]).collect())) == apart
