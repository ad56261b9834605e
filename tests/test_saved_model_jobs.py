"""Jobs that use what a training run saved and wrote."""

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.models import classifiers, evaluation
from orderlens.sources.catalog import load_order_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_comparison_report_and_scores_of_unreviewed_orders(spark, sf0001):
    report = jobs.model_comparison_report(spark, sf0001)
    assert report.columns == ["model", "accuracy", "f1_score", "weighted_precision", "weighted_recall", "roc_auc"]
    found = report.collect()
    assert sorted(r.model for r in found) == sorted(classifiers.MODELS)
    assert [r.model for r in found] == [r.model for r in evaluation.best_first(report).collect()]

    folder = jobs._model_folder(spark, sf0001)
    saved = classifiers.saved_versions(spark, folder)
    scored = jobs.score_unreviewed_orders(spark, sf0001)
    assert rows(scored) == rows(jobs.score_unreviewed_orders(spark, sf0001))
    assert classifiers.saved_versions(spark, folder) == saved  # nothing was trained again
    t = load_order_tables(spark, sf0001, names=["order_headers", "order_reviews"])
    unreviewed = t["order_headers"].join(t["order_reviews"], "order_id", "left_anti").select("order_id")
    assert rows(scored.select("order_id")) == rows(unreviewed)
    wrong = (F.col("prediction") == 1.0) != (F.col("probability_1") > 0.5)
    assert scored.where(wrong | F.col("probability_1").isNull()).count() == 0


def test_every_model_predicts_every_test_order(spark, sf0001):
    found = jobs.predictions_by_model(spark, sf0001)
    test = jobs.test_order_features(spark, sf0001).select("order_id")
    for name in classifiers.MODELS:
        assert rows(found.where(F.col("model") == name).select("order_id")) == rows(test)
    copied = found.drop("model", "prediction").distinct()
    assert copied.count() == test.count()
