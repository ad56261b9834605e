"""The four class-weighted satisfaction classifiers, training, comparison and persistence."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from orderlens.models.preprocessing import fit_preparation
from orderlens.models.split import class_weights, train_test_split, with_class_weights
from orderlens.session import shared_folder

WEIGHT = "class_weight"

LOGISTIC_REGRESSION = "Logistic Regression"
DECISION_TREE = "Decision Tree Classifier"
RANDOM_FOREST = "Random Forest Classifier"
GRADIENT_BOOSTED_TREES = "Gradient Boosted Tree Classifier"


def logistic_regression(max_iter: int = 60, reg_param: float = 0.05, elastic_net: float = 0.0):
    return LogisticRegression(
        featuresCol="features", labelCol="label", weightCol=WEIGHT,
        maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
    )


def decision_tree(max_depth: int = 8, seed: int = 42):
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", weightCol=WEIGHT, maxDepth=max_depth, seed=seed
    )


def random_forest(num_trees: int = 50, max_depth: int = 8, seed: int = 42):
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol=WEIGHT,
        numTrees=num_trees, maxDepth=max_depth, seed=seed,
    )


def gradient_boosted_trees(max_iter: int = 30, max_depth: int = 5, seed: int = 42):
    return GBTClassifier(
        featuresCol="features", labelCol="label", weightCol=WEIGHT,
        maxIter=max_iter, maxDepth=max_depth, seed=seed,
    )


MODELS: Mapping[str, Callable[[], object]] = {
    LOGISTIC_REGRESSION: logistic_regression,
    DECISION_TREE: decision_tree,
    RANDOM_FOREST: random_forest,
    GRADIENT_BOOSTED_TREES: gradient_boosted_trees,
}


@dataclass
class PreparedSplit:
    """Training and test rows with weights and fitted feature vectors, persisted for reuse."""

    preparation: PipelineModel
    train: DataFrame
    test: DataFrame
    raw_test: DataFrame

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def deterministic_layout(df: DataFrame, key: str = "order_id", partitions: int | None = None) -> DataFrame:
    """Hash-partition on ``key`` into a fixed number of partitions and sort inside each.

    Tree learners sample rows to find split candidates, so their result depends on which rows
    sit in which partition and in what order. Rows arriving from a shuffle have no fixed order;
    this layout makes refits on the same data give the same model.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)


def prepare_split(features: DataFrame, seed: int = 42, partitions: int | None = None) -> PreparedSplit:
    """Split by order, weight the classes and fit the feature preparation on training rows.

    The prepared rows are persisted (memory, spilling to disk) because every classifier reads
    them several times; a lost executor recomputes its blocks from the checkpoint. Of the prepared
    columns only ``features`` is kept, and training rows hold nothing that no classifier reads.
    """
    # One reliable checkpoint in the shared folder: every preparation stage and classifier
    # reads these rows, and a lost executor then re-reads them instead of re-running the joins.
    shared_folder(features.sparkSession)
    features = deterministic_layout(features, partitions=partitions).checkpoint(eager=True)
    train, test = train_test_split(features, seed=seed)
    weights = class_weights(train)
    train = with_class_weights(train, weights)
    test = with_class_weights(test, weights)
    prep = fit_preparation(train)
    train_p = prep.transform(train).select("label", WEIGHT, "features").persist(StorageLevel.MEMORY_AND_DISK)
    test_p = prep.transform(test).select(*test.columns, "features").persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedSplit(prep, train_p, test_p, test)


def fit_classifier(split: PreparedSplit, estimator) -> PipelineModel:
    """Fit one classifier on the prepared training rows; return preparation plus classifier."""
    fitted = estimator.fit(split.train)
    return PipelineModel(stages=[*split.preparation.stages, fitted])


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def score_prepared(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Apply only the classifier stage to rows that already carry ``features``."""
    return classifier_of(model).transform(prepared)


def score_orders(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Run the whole saved pipeline: adds prediction, probability and rawPrediction."""
    return model.transform(df)


def test_predictions(scored: DataFrame) -> DataFrame:
    """order_id, label, prediction, probability_1 of scored rows."""
    return scored.select(
        "order_id",
        "label",
        "prediction",
        vector_to_array("probability")[1].alias("probability_1"),
    )


def probability_table(scored: DataFrame) -> DataFrame:
    """order_id, label, prediction, probability (both class probabilities as an array)."""
    return scored.select(
        "order_id", "label", "prediction", vector_to_array("probability").alias("probability")
    )


def satisfaction_chances(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """order_id, prediction, probability_1 of orders that may have no label."""
    chance = vector_to_array("probability")[1].alias("probability_1")
    return score_orders(model, orders).select("order_id", "prediction", chance)


VERSION_PREFIX = "model-"


def _subfolders(spark, path: str) -> list[str]:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def save_model(model: PipelineModel, folder: str) -> str:
    """Save the fitted pipeline as the newest version under ``folder``; return its path.

    Each save writes a new, time-ordered version folder, so a newer model supersedes earlier
    copies without anything being deleted; ``load_model(folder)`` reads the newest one.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{folder.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    model.write().save(path)
    return path


def saved_versions(spark, folder: str) -> list[str]:
    """Names of the model versions saved under ``folder``, oldest first."""
    return sorted(n for n in _subfolders(spark, folder) if n.startswith(VERSION_PREFIX))


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline from its version folder, or the newest version under a folder."""
    spark = SparkSession.active()
    names = _subfolders(spark, path)
    if "metadata" in names or not names:
        return PipelineModel.load(path)
    versions = saved_versions(spark, path)
    if not versions:
        return PipelineModel.load(path)
    return PipelineModel.load(f"{path.rstrip('/')}/{versions[-1]}")
