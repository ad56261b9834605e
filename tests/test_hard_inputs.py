"""Inputs that once broke a job: split topics, stray brackets, huge numbers, vanished columns."""

import pytest

from orderlens import jobs, session
from orderlens.models.evaluation import roc_auc
from orderlens.plans import reports
from orderlens.sources.catalog import load_order_tables
from orderlens.sources.schemas import TOPIC_RECORD


@pytest.fixture(params=[3, 0])
def topic(request, spark, sf0001, tmp_path):
    """The order topic as a folder of three files, and without any record."""
    records = spark.read.schema(TOPIC_RECORD).parquet(f"{sf0001}/order_events.parquet")
    records = records.repartition(3) if request.param else records.limit(0)
    records.write.parquet(str(tmp_path / "order_events.parquet"))
    return str(tmp_path), records.count()


def test_stream_jobs_read_every_file_of_a_topic(spark, topic):
    folder, n = topic
    assert jobs.archive_order_stream(spark, folder).count() == n
    assert jobs.stamp_processing_time(spark, folder).count() == n
    expected = jobs.decode_order_events(spark, folder)
    ids = expected.where("order_id is not null").select("order_id").distinct().count()
    assert jobs.dedupe_order_events(spark, folder).where("order_id is not null").count() == ids
    for job in (jobs.event_time_order_metrics, jobs.windowed_order_metrics):
        assert (job(spark, folder).count() > 0) == (n > 0)
    rows = {r["query"]: r["rows"] for r in jobs.run_order_stream(spark, folder).collect()}
    assert rows["archive"] == n


def test_auc_of_no_rows_is_null(spark):
    assert roc_auc(spark.createDataFrame([], "s double, label double"), "s").collect()[0][0] is None


def test_loading_notices_a_vanished_column(spark, sf0001, tmp_path):
    sellers = spark.read.parquet(f"{sf0001}/sellers.parquet")
    path = str(tmp_path / "sellers.parquet")
    sellers.write.parquet(path)
    load_order_tables(spark, str(tmp_path), names=["sellers"], register=False)["sellers"].count()
    sellers.drop("seller_city").write.mode("overwrite").parquet(path)
    with pytest.raises(Exception, match="seller_city"):
        load_order_tables(spark, str(tmp_path), names=["sellers"], register=False)


def test_reviews_survive_csv(spark, sf001, tmp_path):
    reviews = spark.read.parquet(f"{sf001}/order_reviews.parquet")
    reviews.write.option("escape", '"').csv(str(tmp_path / "order_reviews.csv"), header=True)
    loaded = load_order_tables(spark, str(tmp_path), "csv", ["order_reviews"], register=False)["order_reviews"]
    assert loaded.count() == reviews.count()


def test_scoring_uses_the_saved_model(spark, sf0001, monkeypatch):
    first = {r.order_id: r.prediction for r in jobs.score_orders(spark, sf0001).collect()}

    def no_training(self):
        raise AssertionError("trained again")

    monkeypatch.setattr(jobs.training.SatisfactionRun, "fit_all", no_training)
    assert {r.order_id: r.prediction for r in jobs.score_orders(spark, sf0001).collect()} == first


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(Session())
