"""Satisfaction models: split, weights, encodings, scaling, training, persistence and metrics."""

import math
import os
import random
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.models import classifiers, evaluation, split
from orderlens.models import preprocessing as prep
from orderlens.models.training import SatisfactionRun
from orderlens.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@pytest.fixture(scope="module")
def feats(spark, sf001):
    return jobs.build_order_features(spark, sf001).persist()


@pytest.fixture(scope="module")
def run(feats):
    r = SatisfactionRun(feats)
    r.fit_all()
    yield r
    r.release()


def test_split_is_disjoint_complete_and_stable(feats):
    a = split.split_assignment(feats)
    b = split.split_assignment(feats.repartition(7))
    assert a.count() == feats.count() == a.select("order_id").distinct().count()
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("split") == "train").count() / a.count()
    assert 0.75 < share < 0.85


def test_class_weights_equalise_weighted_counts(feats):
    train, _ = split.train_test_split(feats)
    w = split.with_class_weights(train, split.class_weights(train))
    sums = [r[1] for r in w.groupBy("label").agg(F.sum("class_weight")).collect()]
    assert len(sums) == 2 and sums[0] == pytest.approx(sums[1])


def test_category_index_agrees_with_string_indexer(run, feats):
    train, _ = split.train_test_split(feats)
    idx = {(r[0], r[1]): r[2] for r in prep.index_categories(train).collect()}
    indexer = run.split.preparation.stages[1]
    for col, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        for i, label in enumerate(labels):
            assert idx[(col, label)] == i


def test_medians_are_within_rank_tolerance(feats):
    train, _ = split.train_test_split(feats)
    medians = dict(prep.impute_medians(train).collect())
    assert list(medians) == NUMERIC_FEATURES
    pdf = train.select(*NUMERIC_FEATURES).toPandas()
    for c in NUMERIC_FEATURES:
        values = sorted(v for v in pdf[c] if v is not None and not math.isnan(v))
        n = len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == medians[c]]
        assert ranks, c
        assert min(abs(r - target) for r in ranks) <= 0.001 * n, c


def test_assembled_and_scaled_vectors(run, spark, sf001):
    raw = jobs.assemble_features(spark, sf001)
    sizes = {r[0]: r[1] for r in jobs.one_hot_encode(spark, sf001).groupBy("column_name").agg(F.max("size")).collect()}
    lengths = {r[0] for r in raw.select(F.size("raw_features")).distinct().collect()}
    assert lengths == {27 + sum(sizes.values())}
    scaled = jobs.scale_features(spark, sf001)
    train_ids = split.split_assignment(jobs.build_order_features(spark, sf001)).where(F.col("split") == "train")
    stats = raw.join(train_ids, "order_id").select(F.stddev_samp(F.col("raw_features")[0]).alias("s")).first()["s"]
    pair = raw.join(scaled, "order_id").select(F.col("raw_features")[0].alias("r"), F.col("features")[0].alias("f")).first()
    assert pair["f"] == pytest.approx(pair["r"] / stats)


@pytest.mark.parametrize("name", list(classifiers.MODELS))
def test_models_beat_chance_and_are_consistent(run, name):
    pred = run.predictions(name)
    auc = evaluation.roc_auc(pred, "probability_1").first()["roc_auc"]
    assert auc > 0.5
    bad = pred.where(
        (F.col("probability_1") < 0)
        | (F.col("probability_1") > 1)
        | ((F.col("probability_1") > 0.5) & (F.col("prediction") != 1.0))
        | ((F.col("probability_1") < 0.5) & (F.col("prediction") != 0.0))
    )
    assert bad.count() == 0


def test_only_needed_columns_are_kept_in_memory(run, feats):
    assert run.split.train.columns == ["label", "class_weight", "features"]
    assert set(run.split.test.columns) == {*feats.columns, "class_weight", "features"}
    outputs = {"class_weight", "rawPrediction", "probability", "prediction"}
    assert all(set(scored.columns) == {*feats.columns, *outputs} for scored in run.scored.values())


def test_comparison_orders_by_f1_then_auc(run):
    rows = run.comparison().collect()
    assert [r["model"] for r in rows] == [r["model"] for r in sorted(rows, key=lambda r: (-r["f1_score"], -r["roc_auc"]))]
    for r in rows:
        assert r["weighted_recall"] == r["accuracy"]
        for k in ["accuracy", "f1_score", "weighted_precision", "weighted_recall", "roc_auc"]:
            assert 0.0 <= r[k] <= 1.0


def test_metrics_agree_with_mllib_evaluators(run):
    scored = run.best_scored()
    ours = evaluation.classification_metrics(scored).first()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert ours["accuracy"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "accuracy"}))
    assert ours["f1_score"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "f1"}))
    assert ours["weighted_precision"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "weightedPrecision"}))
    assert ours["weighted_recall"] == pytest.approx(ev.evaluate(scored, {ev.metricName: "weightedRecall"}))
    exact = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", numBins=0)
    with_p = scored.withColumn("p1", vector_to_array("probability")[1])
    assert evaluation.roc_auc(with_p, "p1").first()["roc_auc"] == pytest.approx(
        exact.evaluate(scored), abs=1e-9
    )


def test_saved_model_predicts_the_same(run, feats, tmp_path):
    folder = str(tmp_path / "model")
    first = run.save_best(folder)
    newest = run.save_best(folder)  # a newer copy supersedes the earlier one
    assert newest > first and os.path.isdir(first) and os.path.isdir(newest)
    reloaded = classifiers.load_model(folder)
    assert type(reloaded.stages[-1]) is type(classifiers.load_model(newest).stages[-1])
    _, raw_test = split.train_test_split(feats)
    again = classifiers.score_orders(reloaded, raw_test).select("order_id", F.col("prediction").alias("p2"))
    joined = run.best_scored().select("order_id", "prediction").join(again, "order_id")
    assert joined.where(F.col("prediction") != F.col("p2")).count() == 0
    assert joined.count() == run.split.test.count()


def brute_force_auc(pairs):
    pos = [s for s, y in pairs if y == 1.0]
    neg = [s for s, y in pairs if y == 0.0]
    wins = Fraction(0)
    for p in pos:
        for n in neg:
            wins += 1 if p > n else Fraction(1, 2) if p == n else 0
    return float(wins / (len(pos) * len(neg)))


def test_exact_auc_matches_pair_counting_with_ties(spark):
    rng = random.Random(7)
    # Made-up scores with many ties and an outlier, to exercise the bucketed prefix sums.
    pairs = [(float(rng.randint(0, 20)), float(rng.random() < 0.4)) for _ in range(400)] + [(1e9, 1.0), (-1e9, 0.0)]
    df = spark.createDataFrame(pairs, "score double, label double")
    got = evaluation.roc_auc(df, "score", buckets=8).first()["roc_auc"]
    assert got == pytest.approx(brute_force_auc(pairs), abs=1e-12)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.2, 1.0)], "score double, label double")
    assert evaluation.roc_auc(df, "score").first()["roc_auc"] is None


def test_refitting_gives_the_same_predictions(feats):
    first = SatisfactionRun(feats)
    second = SatisfactionRun(feats)
    for name in [classifiers.DECISION_TREE, classifiers.RANDOM_FOREST]:
        a = first.predictions(name).select("order_id", F.col("probability_1").alias("a"))
        b = second.predictions(name).select("order_id", F.col("probability_1").alias("b"))
        assert a.join(b, "order_id").where(F.col("a") != F.col("b")).count() == 0
    first.release()
    second.release()
