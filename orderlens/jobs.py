"""One entry point per named query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder (any Hadoop URI) holding ``<table>.parquet`` for the batch order
tables, ``order_events.parquet`` for the recorded order topic and ``cart_lines.parquet``.
Each job reads only the tables it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models import classifiers, drivers, evaluation, lateness, segments, training
from orderlens.models import preprocessing as prep
from orderlens.models import split
from orderlens.operators import quality
from orderlens.plans import cities, features, forecast, insights, reports
from orderlens.session import fresh_subfolder, shared_folder
from orderlens.sources import catalog
from orderlens.sources.catalog import load_order_tables as _load
from orderlens.sources.reports import read_report, write_report
from orderlens.sources.schemas import BATCH_TABLES, CART_LINES
from orderlens.sources.spreadsheets import describe_spreadsheets
from orderlens.streaming import checkout, daily_sales, events, ingest, runner


def _tables(spark: SparkSession, tables_dir: str, *names: str):
    return _load(spark, tables_dir, names=names or list(BATCH_TABLES))


# ---------------------------------------------------------------- business reports


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue(_tables(spark, tables_dir, "order_headers", "order_payments"))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "products", "category_translation")
    return reports.category_revenue_share(t)


def top_sellers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_sellers_by_state(_tables(spark, tables_dir, "order_items", "sellers"))


def above_average_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "customers", "order_headers", "order_payments")
    return reports.above_average_customers(t)


def customer_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "customers", "order_headers", "order_payments")
    return reports.customer_tiers(t)


def quarterly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_growth(_tables(spark, tables_dir, "order_headers", "order_payments"))


def late_delivery_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_delivery_by_state(_tables(spark, tables_dir, "order_headers", "customers"))


def review_by_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.review_by_delivery_speed(_tables(spark, tables_dir, "order_headers", "order_reviews"))


def high_revenue_low_rating_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "order_reviews")
    return reports.high_revenue_low_rating_sellers(t)


def product_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_monthly_growth(_tables(spark, tables_dir, "order_items", "order_headers"))


def category_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "order_headers", "products", "category_translation")
    return reports.category_monthly_revenue(t)


def monthly_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_status_mix(_tables(spark, tables_dir, "order_headers"))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "order_headers", "order_reviews", "sellers")
    return reports.seller_scorecard(t)


def state_delivery_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_headers", "customers", "order_reviews")
    return reports.state_delivery_review_summary(t)


def approx_monthly_unique_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_headers", "customers")
    return reports.approx_monthly_unique_buyers(t)


def approx_delivery_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_headers", "customers")
    return reports.approx_delivery_days_quantiles(t)


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_categories(category_revenue_share(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(above_average_customers(spark, tables_dir))


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_distribution(customer_tiers(spark, tables_dir))


def quarter_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarter_trend(quarterly_growth(spark, tables_dir))


def top_product_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_product_trends(product_monthly_growth(spark, tables_dir))


# ---------------------------------------------------------------- loading, profiling and cleaning


def load_order_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and register the nine batch tables; one row of shape per table."""
    return catalog.table_shapes(_tables(spark, tables_dir))


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.table_shapes(_tables(spark, tables_dir))


def schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_report(spark, _tables(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profiles(_tables(spark, tables_dir))


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_audits(_tables(spark, tables_dir))


def profile_order_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_tables(_tables(spark, tables_dir))


def drop_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.drop_duplicate_rows(_tables(spark, tables_dir, "geolocation")["geolocation"])


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_review_dates(_tables(spark, tables_dir, "order_reviews")["order_reviews"])


def normalize_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.normalize_review_scores(_tables(spark, tables_dir, "order_reviews")["order_reviews"])


def fill_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _tables(spark, tables_dir, "customers")["customers"]
    return quality.fill_unknown(customers, ["customer_state"]).select("customer_id", "customer_state")


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reviews_with_scores(_tables(spark, tables_dir, "order_reviews")["order_reviews"])


def quarantine_bad_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write failing review rows to a quarantine table and return that table.

    The passing rows are what later steps read; here they are only split off.
    """
    bad, _good = quality.quarantine_bad_reviews(_tables(spark, tables_dir, "order_reviews")["order_reviews"])
    path = fresh_subfolder(spark, "review-quarantine")
    quality.write_quarantine(bad, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- order features

FEATURE_TABLES = (
    "customers",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.build_order_features(_tables(spark, tables_dir, *FEATURE_TABLES))


def build_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir)


def payment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.payment_features(_tables(spark, tables_dir, "order_payments")["order_payments"])


def enrich_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "products", "category_translation", "sellers")
    return features.enrich_items(t)


def item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.item_features(enrich_items(spark, tables_dir))


def order_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.order_review_scores(_tables(spark, tables_dir, "order_reviews")["order_reviews"])


def review_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.review_score_distribution(order_review_scores(spark, tables_dir))


def delivery_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.delivery_features(_tables(spark, tables_dir, "order_headers")["order_headers"])


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.calendar_features(_tables(spark, tables_dir, "order_headers")["order_headers"])


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.label_distribution(_features(spark, tables_dir))


# ---------------------------------------------------------------- buying behaviour and reconciliation


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.customer_cohort_retention(_tables(spark, tables_dir, "customers", "order_headers"))


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "products", "category_translation")
    return insights.categories_bought_together(t)


def shipping_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "order_headers", "customers", "sellers", "geolocation")
    return insights.shipping_lanes(t)


def reconcile_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.reconcile_order_payments(_tables(spark, tables_dir, "order_headers", "order_items", "order_payments"))


def review_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.review_words(_tables(spark, tables_dir, "order_reviews"))


def unify_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cities.unify_city_names(_tables(spark, tables_dir, *cities.CITY_COLUMNS))


def forecast_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir, "order_items", "order_headers", "products", "category_translation")
    return forecast.forecast_category_revenue(t)


def segment_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_customers(_tables(spark, tables_dir, "customers", "order_headers", "order_payments"))


def predict_late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [name for name in FEATURE_TABLES if name != "order_reviews"]
    return lateness.predict_late_deliveries(_tables(spark, tables_dir, *tables))


# ---------------------------------------------------------------- model preparation


def _train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _test = split.train_test_split(_features(spark, tables_dir))
    return train


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.split_assignment(_features(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.class_weights(_train_rows(spark, tables_dir))


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.impute_medians(_train_rows(spark, tables_dir))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.index_categories(_train_rows(spark, tables_dir))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _features(spark, tables_dir)
    train, _test = split.train_test_split(rows)
    return prep.one_hot_positions(rows, prep.index_categories(train))


def _prepared_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _features(spark, tables_dir)
    train, _test = split.train_test_split(rows)
    return prep.fit_preparation(train).transform(rows)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.assembled(_prepared_rows(spark, tables_dir))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.scaled(_prepared_rows(spark, tables_dir))


# ---------------------------------------------------------------- satisfaction models


def _run(spark: SparkSession, tables_dir: str) -> training.SatisfactionRun:
    return training.SatisfactionRun(_features(spark, tables_dir))


def _finish(run: training.SatisfactionRun, result: DataFrame) -> DataFrame:
    """Write the (small) result to the checkpoint folder, then free the run's cached rows."""
    out = result.checkpoint(eager=True)
    run.release()
    return out


def _one_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return _finish(run, run.predictions(name))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_model(spark, tables_dir, classifiers.LOGISTIC_REGRESSION)


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_model(spark, tables_dir, classifiers.DECISION_TREE)


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_model(spark, tables_dir, classifiers.RANDOM_FOREST)


def gradient_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_model(spark, tables_dir, classifiers.GRADIENT_BOOSTED_TREES)


def _trained(spark: SparkSession, tables_dir: str) -> training.SatisfactionRun:
    run = _run(spark, tables_dir)
    run.fit_all()
    return run


def _model_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the best models for these tables are kept, the same for every job that shares the folder."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/satisfaction-models/{tables}"


def train_satisfaction_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and compare the four models, save the best and write its reports."""
    run = _trained(spark, tables_dir)
    run.save_best(_model_folder(spark, tables_dir))
    run.write_reports(fresh_subfolder(spark, "model-reports"))
    return _finish(run, run.comparison())


def save_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the best model, reload it and check it predicts the test rows as before.

    One row: model, path, test_rows, matching_predictions.
    """
    run = _trained(spark, tables_dir)
    name = run.best_name()
    path = run.save_best(_model_folder(spark, tables_dir))
    reloaded = classifiers.score_orders(classifiers.load_model(path), run.split.raw_test).select(
        "order_id", F.col("prediction").alias("reloaded")
    )
    check = run.best_scored().select("order_id", "prediction").join(reloaded, "order_id")
    return _finish(run, check.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("prediction") == F.col("reloaded")).alias("matching_predictions"),
    ).select(F.lit(name).alias("model"), F.lit(path).alias("path"), "test_rows", "matching_predictions"))


def score_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test orders with the newest saved model; train and save one if there is none."""
    folder = _model_folder(spark, tables_dir)
    run = _run(spark, tables_dir)
    if not classifiers.saved_versions(spark, folder):
        run.fit_all()
        run.save_best(folder)
    scored = classifiers.score_orders(classifiers.load_model(folder), run.split.raw_test)
    return _finish(run, classifiers.probability_table(scored))


def _saved_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The newest model saved for these tables; one is trained only if there is none."""
    folder = _model_folder(spark, tables_dir)
    if not classifiers.saved_versions(spark, folder):
        run = _trained(spark, tables_dir)
        run.save_best(folder)
        run.release()
    return classifiers.load_model(folder)


def score_unreviewed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict satisfaction for unreviewed orders with the newest saved model; train one only if there is none."""
    orders = features.unreviewed_order_features(_tables(spark, tables_dir, *FEATURE_TABLES))
    return classifiers.satisfaction_chances(_saved_model(spark, tables_dir), orders)


def satisfaction_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the order features by how much the newest saved model relies on them, on the test orders."""
    return drivers.satisfaction_drivers(_saved_model(spark, tables_dir), test_order_features(spark, tables_dir))


def predictions_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the four models predicts for every test order."""
    run = _trained(spark, tables_dir)
    return _finish(run, evaluation.predictions_by_model(run.scored))


def model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the models, save the best, write their comparison as CSV and read it back, best model first."""
    run = _trained(spark, tables_dir)
    run.save_best(_model_folder(spark, tables_dir))
    comparison = run.comparison()
    path = write_report(comparison, fresh_subfolder(spark, "model-comparison"))
    schema = comparison.schema
    run.release()
    return evaluation.best_first(read_report(spark, path, schema))


def write_model_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the comparison and the best model's five report tables; list what was written."""
    run = _trained(spark, tables_dir)
    paths = run.write_reports(fresh_subfolder(spark, "model-reports"))
    run.release()
    return training.written_reports(spark, paths)


def export_spreadsheet_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six model reports as single CSV files and describe what the files hold."""
    run = _trained(spark, tables_dir)
    paths = run.write_spreadsheets(fresh_subfolder(spark, "spreadsheets"))
    run.release()
    return describe_spreadsheets(spark, paths)


def test_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test rows of the order feature table."""
    _train, test = split.train_test_split(_features(spark, tables_dir))
    return test


def diagnose_by_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.diagnose_by_lateness(test_order_features(spark, tables_dir))


def diagnose_by_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.diagnose_by_delivery_speed(test_order_features(spark, tables_dir))


# ---------------------------------------------------------------- live order topic

ONCE = {"availableNow": True}


def _replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner.read_recorded_topic(spark, tables_dir)


def _cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.read_table(spark, tables_dir.rstrip("/") + "/cart_lines.parquet", CART_LINES)


def decode_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.decode_order_events(runner.read_recorded_batch(spark, tables_dir))


def late_arrival_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.late_arrival_events(runner.read_recorded_batch(spark, tables_dir))


def archive_order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the recorded topic into a JSON archive and read the archive back."""
    out = fresh_subfolder(spark, "order-archive")
    decoded = events.with_processing_time(events.decode_order_events(_replay(spark, tables_dir)))
    q = runner.archive_stream(decoded, f"{out}/data", f"{out}/checkpoint", trigger=ONCE, name=None)
    runner.await_all([q])
    return runner.read_archive(spark, f"{out}/data")


def stamp_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic, stamp each micro-batch's rows with its processing time, read back."""
    out = fresh_subfolder(spark, "stamped-events")
    stamped = events.with_processing_time(events.decode_order_events(_replay(spark, tables_dir)))
    q = (
        stamped.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(**ONCE)
        .start()
    )
    runner.await_all([q])
    return spark.read.schema(stamped.schema).parquet(f"{out}/data")


def _snapshot(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    out = fresh_subfolder(spark, name)
    q = runner.publish_snapshots(result, f"{out}/table", f"{out}/checkpoint", trigger=ONCE)
    runner.await_all([q])
    return runner.read_latest_snapshot(spark, f"{out}/table", result.schema)


def windowed_order_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = events.with_processing_time(events.decode_order_events(_replay(spark, tables_dir)))
    return _snapshot(spark, events.windowed_order_metrics(decoded), "processing-time-metrics")


def event_time_order_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = events.decode_order_events(_replay(spark, tables_dir))
    return _snapshot(spark, events.event_time_order_metrics(decoded), "event-time-metrics")


def dedupe_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic through the stateful dedup; the change log is read back per order id."""
    decoded = events.decode_order_events(_replay(spark, tables_dir))
    out = fresh_subfolder(spark, "deduped-events")
    deduped = events.dedupe_order_events(decoded)
    q = runner.publish_changes(deduped, f"{out}/changes", f"{out}/checkpoint", ONCE)
    runner.await_all([q])
    return runner.read_latest_rows(spark, f"{out}/changes", ["order_id"], deduped.schema)


def unified_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the live topic and add its orders to the history's daily sales."""
    live = daily_sales.collect_live_orders(_replay(spark, tables_dir), fresh_subfolder(spark, "live-orders"))
    return daily_sales.unified_daily_sales(_tables(spark, tables_dir, "order_headers", "order_payments"), live)


def ingest_live_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the live topic into an order table by purchase day; say what became of every record."""
    _orders, received = ingest.ingest_live_orders(_replay(spark, tables_dir), fresh_subfolder(spark, "live-intake"))
    return received


def run_order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the archive and metrics queries together on one replayed source.

    One row per query: query, rows (archived records, or metric groups published).
    """
    out = fresh_subfolder(spark, "order-stream")
    queries = runner.run_order_stream(
        _replay(spark, tables_dir),
        f"{out}/archive",
        f"{out}/archive-checkpoint",
        f"{out}/metrics-checkpoint",
        trigger=ONCE,
        metrics_sink="snapshot",
        metrics_options={"path": f"{out}/metrics"},
    )
    runner.await_all(queries)
    archived = runner.read_archive(spark, f"{out}/archive").agg(F.count(F.lit(1)).alias("rows"))
    published = events.windowed_order_metrics(events.with_processing_time(decode_order_events(spark, tables_dir)))
    metrics = runner.read_latest_snapshot(spark, f"{out}/metrics", published.schema)
    metrics = metrics.agg(F.count(F.lit(1)).alias("rows"))
    return archived.select(F.lit("archive").alias("query"), "rows").unionByName(
        metrics.select(F.lit("windowed_metrics").alias("query"), "rows")
    )


def carts_to_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout.carts_to_order_events(_cart_lines(spark, tables_dir))


def publish_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout.encode_order_events(carts_to_order_events(spark, tables_dir))
