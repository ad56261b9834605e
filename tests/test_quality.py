"""Parsing, cleaning, profiling and CSV round trips on small made-up rows with dirty values."""

from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import parse_datetime_text, parse_score, rounded_ratio
from orderlens.operators import quality
from orderlens.sources import catalog
from orderlens.sources.schemas import BATCH_TABLES


def test_score_text_parsing(spark):
    # Made-up score texts as broken exports leave them.
    texts = ["5", " 4 ", "5.0", "\t3\n", "N/A", '"', "obrigado", "2022-03-0", "5d", "0x10", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_score("t")).collect()]
    assert got == [5.0, 4.0, 5.0, 3.0, None, None, None, None, None, None, None, None]


def test_datetime_text_parsing_is_strict_and_utc(spark):
    # Made-up date texts: valid, padded, impossible and partial.
    texts = ["2023-02-28 10:00:00", " 2023-02-28 10:00:00 ", "2023-02-29 10:00:00", "2023-2-28 10:00:00",
             "2023-02-28 24:00:00", "2023-02-28", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = df.select(parse_datetime_text("t").alias("ts"))
    got = [r[0] for r in parsed.select(F.date_format(F.convert_timezone(None, F.lit("UTC"), "ts"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2023-02-28 10:00:00", "2023-02-28 10:00:00", None, None, None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        again = [r[0] for r in df.select(F.unix_seconds(parse_datetime_text("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int(datetime(2023, 2, 28, 10, tzinfo=timezone.utc).timestamp())
    assert again[:2] == [expected, expected]


def test_fill_unknown_keeps_other_text_untrimmed(spark):
    rows = [("a", None), ("b", ""), ("c", "   "), ("d", " vn"), ("e", "SP")]
    df = spark.createDataFrame(rows, "customer_id string, customer_state string")
    got = dict(quality.fill_unknown(df, ["customer_state"]).collect())
    assert got == {"a": "Unknown", "b": "Unknown", "c": "Unknown", "d": " vn", "e": "SP"}


def test_duplicates_and_nulls_compare_equal(spark):
    rows = [(1, 1.0, None), (1, 1.0, None), (1, float("nan"), "x"), (1, float("nan"), "x"), (2, 0.0, "X")]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    audit = quality.duplicate_audit(df, "t").first()
    assert (audit["rows_before"], audit["rows_after"], audit["duplicate_rows"]) == (5, 3, 2)
    assert quality.drop_duplicate_rows(df).count() == 3
    profile = {r["column_name"]: r for r in quality.profile_table(df, "t").collect()}
    assert profile["c"]["null_count"] == 2 and profile["b"]["null_count"] == 0
    assert profile["a"]["table_rows"] == 5 and profile["a"]["table_distinct_rows"] == 3
    nulls = dict((r["column_name"], r["null_count"]) for r in quality.null_profile(df, "t").collect())
    assert nulls == {"a": 0, "b": 0, "c": 2}


def test_quarantine_names_every_failed_check(spark):
    # Made-up review rows, each failing a different mix of checks.
    rows = [
        ("r1", "o1", "5", "2023-01-01 10:00:00", "2023-01-02 10:00:00"),
        ("r2", "o2", "6", "2023-01-01 10:00:00", ""),
        ("r3", "o3", None, "bad", None),
        ("r4", "o4", " 4 ", "2023-01-01 10:00:00", "2023-01-02 10:00:00"),
    ]
    df = spark.createDataFrame(
        rows, "review_id string, order_id string, review_score string, review_creation_date string, review_answer_timestamp string"
    )
    bad, good = quality.quarantine_bad_reviews(df)
    reasons = {r["review_id"]: r["reasons"] for r in bad.collect()}
    assert reasons == {
        "r2": ["bad_score", "bad_answer_timestamp"],
        "r3": ["bad_score", "bad_creation_date", "bad_answer_timestamp"],
    }
    assert sorted(r["review_id"] for r in good.collect()) == ["r1", "r4"]
    assert good.columns == df.columns


def test_missing_declared_column_raises(spark, tmp_path):
    spark.createDataFrame([("x",)], "customer_id string").write.parquet(str(tmp_path / "customers.parquet"))
    with pytest.raises(catalog.MissingColumnError):
        catalog.load_order_tables(spark, str(tmp_path), names=["customers"])


def test_columns_bind_by_name_not_position(spark, tmp_path):
    cols = list(reversed(BATCH_TABLES["sellers"].fieldNames()))
    spark.createDataFrame([("SP", "cidade", "7", "s1")], ", ".join(f"{c} string" for c in cols)).write.parquet(
        str(tmp_path / "sellers.parquet")
    )
    t = catalog.load_order_tables(spark, str(tmp_path), names=["sellers"])
    r = t["sellers"].first()
    assert (r["seller_id"], r["seller_zip_code_prefix"], r["seller_state"]) == ("s1", 7, "SP")


def half_away(value: Fraction, places: int) -> float:
    d = Decimal(value.numerator) / Decimal(value.denominator)
    q = Decimal(1).scaleb(-places)
    return float((abs(d) * 1).quantize(q, rounding=ROUND_HALF_UP).copy_sign(d)) if d else 0.0


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9).filter(lambda x: x != 0)), min_size=1, max_size=20),
    st.sampled_from([(2, 1), (2, 100), (1, 100), (4, 1)]),
)
def test_rounded_ratio_is_exact(spark, pairs, spec):
    places, times = spec
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", places=places, times=times)).collect()]
    want = [half_away(Fraction(n * times, d), places) for n, d in pairs]
    assert got == want


def test_rounded_ratio_half_cases(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (1, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", places=2)).collect()]
    assert got == [0.13, -0.13, 0.01, None, None]


def test_generic_numeric_and_timestamp_normalisation(spark):
    # Made-up text columns as a CSV export leaves them.
    rows = [("1", " 2.50 ", "2023-01-01 00:00:00", "x"), ("n/a", "", " 2023-12-31 23:59:59 ", None)]
    df = spark.createDataFrame(rows, "seq string, value string, ts string, keep string")
    nums = quality.normalize_numerics(df, {"seq": "int", "value": "double"}, keep=["keep"])
    assert [tuple(r) for r in nums.collect()] == [("x", 1, 2.5), (None, None, None)]
    times = quality.normalize_timestamps(df, ["ts"]).select(F.unix_seconds("ts")).collect()
    assert [r[0] for r in times] == [1672531200, 1704067199]


def test_csv_without_schema_infers_types(spark, tmp_path):
    spark.createDataFrame([(1, 2.5, "a")], "i int, d double, s string").write.option("header", "true").csv(
        str(tmp_path / "t")
    )
    df = catalog.read_csv_table(spark, str(tmp_path / "t"))
    assert dict(df.dtypes) == {"i": "int", "d": "double", "s": "string"}


def test_numbers_too_large_for_their_column_become_null(spark):
    schema = T.StructType([T.StructField("code", T.IntegerType())])
    found = catalog.bind_schema(spark.sql("select * from values (5L), (3000000000L) t(code)"), schema)
    assert [r.code for r in found.collect()] == [5, None]
