"""Revenue forecast per product category from its own and the whole shop's past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.reports import category_monthly_revenue
from orderlens.sources.catalog import Tables

HORIZON = 3
YEAR = 12


def _month_number(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("int") * YEAR + F.substring(month, 6, 2).cast("int") - 1


def _total(revenue: Column, first: Column, last: Column) -> Column:
    """Sum of the months from ``first`` to ``last`` in a map of month number to revenue."""
    known = lambda month: F.coalesce(F.try_element_at(revenue, month), F.lit(0.0))
    return F.aggregate(F.sequence(first, last), F.lit(0.0), lambda total, month: total + known(month))


def expected_revenue(own: Column, shop: Column, known_to: Column, month: Column) -> Column:
    """A category's revenue in ``month``, judged by the months up to ``known_to`` alone.

    The shop as a whole is expected to sell what it sold in that month a year before, times its growth
    over the last three months against the same months of that year; without such a year, the mean of
    the last three months. The category gets its share of the shop's last twelve months.
    """
    recent = _total(shop, known_to - 2, known_to)
    year_before = _total(shop, known_to - 2 - YEAR, known_to - YEAR)
    last_time = _total(shop, month - YEAR, month - YEAR)
    level = F.when((year_before > 0) & (last_time > 0), last_time * recent / year_before).otherwise(recent / 3)
    of_shop = F.try_divide(_total(own, known_to - (YEAR - 1), known_to), _total(shop, known_to - (YEAR - 1), known_to))
    return F.greatest(F.coalesce(level * of_shop, F.lit(0.0)), F.lit(0.0))


def forecast_category_revenue(t: Tables) -> DataFrame:
    """Each category's next three months, and a trial of the forecast on the last three known ones.

    The trial uses only what was known before its first month. Revenue shrinks to one row per category
    and month first; maps then hold one entry per month, so their size follows the calendar.
    """
    months = category_monthly_revenue(t).select(
        "product_category_name_english", _month_number(F.col("month")).alias("month"), "revenue"
    )
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "revenue")))
    shop = months.groupBy("month").agg(F.sum(F.col("revenue").cast("decimal(38,2)")).cast("double").alias("revenue"))
    shop = shop.agg(F.struct(by_month.alias("revenue"), F.max("month").alias("last")).alias("shop")).scalar()
    own = months.groupBy("product_category_name_english").agg(by_month.alias("own")).withColumn("shop", shop)
    last, ahead = F.col("shop.last"), F.explode(F.sequence(F.lit(1 - HORIZON), F.lit(HORIZON)))
    rows = own.select("*", ahead.alias("ahead")).withColumn("month", last + F.col("ahead"))
    in_trial = F.col("ahead") <= 0
    known_to = F.when(in_trial, last - HORIZON).otherwise(last)
    return rows.select(
        "product_category_name_english",
        F.format_string("%04d-%02d", F.floor(F.col("month") / YEAR), F.col("month") % YEAR + 1).alias("month"),
        F.when(in_trial, F.coalesce(F.try_element_at("own", F.col("month")), F.lit(0.0))).alias("revenue"),
        expected_revenue(F.col("own"), F.col("shop.revenue"), known_to, F.col("month")).alias("forecast"),
    )
