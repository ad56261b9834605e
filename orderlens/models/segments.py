"""Groups of people who buy alike: how recently, how often and for how much."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import day_diff
from orderlens.models.classifiers import deterministic_layout
from orderlens.plans.reports import payments_per_order
from orderlens.session import shared_folder
from orderlens.sources.catalog import Tables

FIGURES = ["recency_days", "orders", "spending"]


def buying_figures(t: Tables) -> DataFrame:
    """customer_unique_id, days since the last purchase, orders and spending of every paying person."""
    orders = t["order_headers"].select("order_id", "customer_id", "order_purchase_timestamp")
    people = t["customers"].select("customer_id", "customer_unique_id")
    paid = payments_per_order(t).join(orders, "order_id").join(people, "customer_id")
    figures = paid.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("latest"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("paid").cast("double").alias("spending"),
    )
    shared_folder(figures.sparkSession)
    figures = figures.checkpoint(eager=True)
    newest = figures.agg(F.max("latest")).scalar()
    return figures.select("customer_unique_id", day_diff(newest, "latest").alias("recency_days"), "orders", "spending")


def _comparable(people: DataFrame) -> DataFrame:
    """Adds ``figures``: the logarithms of the three figures, centred and scaled to deviation 1."""
    logs = {c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))) for c in FIGURES}
    spread = [F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("deviation")).alias(c) for c, x in logs.items()]
    stats = people.agg(*spread).first()
    scaled = [(x - stats[c].mean) / stats[c].deviation if stats and stats[c].deviation else F.lit(0.0) for c, x in logs.items()]
    return people.withColumn("figures", array_to_vector(F.array(*scaled)))


def segment_customers(t: Tables, k: int = 4, seed: int = 42) -> DataFrame:
    """Put every paying person into one of ``k`` segments of similar buyers; segment 1 spends most.

    The centres are moved until they rest, so everyone is in the segment whose mean is nearest. People
    are laid out by id first: the same tables give the same segments.
    """
    people = deterministic_layout(_comparable(buying_figures(t)), "customer_unique_id")
    if people.isEmpty():
        return people.drop("figures").withColumn("segment", F.lit(1))
    groups = KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, featuresCol="figures", predictionCol="nearest").fit(people)
    grouped = groups.transform(people).drop("figures")
    # one row per segment
    means = grouped.groupBy("nearest").agg(F.avg(F.coalesce("spending", F.lit(0.0))).alias("mean"))
    order = F.row_number().over(Window.partitionBy().orderBy(F.desc("mean"), "nearest"))
    numbered = means.select("nearest", order.alias("segment"))
    return grouped.join(F.broadcast(numbered), "nearest").select("customer_unique_id", *FIGURES, "segment")
