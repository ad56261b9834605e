"""One name for all spellings of a city."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.catalog import Tables

CITY_COLUMNS = {"customers": "customer_city", "sellers": "seller_city", "geolocation": "geolocation_city"}


def normalized(text: Column | str, form: str) -> Column:
    """The text with its accents composed (``NFC``) or taken apart (``NFD``)."""

    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else unicodedata.normalize(form, t) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(normalize, "string")(text)


def clean_city(text: Column) -> Column:
    """The text up to its first slash, in lower case, with single spaces and composed accents."""
    name = F.regexp_replace(text, r"(?s)/.*", "")
    spaced = F.trim(F.regexp_replace(name, r"(?U)\s+", " "))
    return normalized(F.lower(spaced), "NFC")


def unify_city_names(t: Tables) -> DataFrame:
    """Every spelling of a city in the three tables, with the city's most used clean name.

    Spellings that differ only in case, accents, spacing or what follows a slash mean one city. The
    rows are counted per spelling first, so accents are taken apart once per spelling, not per row.
    """
    columns = [t[table].select(F.col(c).alias("spelling")) for table, c in CITY_COLUMNS.items()]
    counted = reduce(DataFrame.union, columns).groupBy("spelling").agg(F.count("*").alias("row_count"))
    clean = counted.withColumn("clean", clean_city(F.col("spelling")))
    letters = F.regexp_replace(normalized("clean", "NFD"), r"\p{M}", "")
    same = clean.withColumn("letters", letters)
    used = F.sum("row_count").over(Window.partitionBy("letters", "clean"))
    most_used = F.min_by("clean", F.struct(-F.col("used"), "clean")).over(Window.partitionBy("letters"))
    return same.withColumn("used", used).select("spelling", most_used.alias("city"), "row_count")
