"""One satisfaction-model training run: split, prepare once, fit the four classifiers, compare
them on held-out orders, keep the best, save it and write its reports.

The winner is chosen on the test rows and delivery outcomes are features, so its score is an
optimistic estimate of a post-delivery model, not of a model used at purchase time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models import classifiers as C
from orderlens.models import evaluation as E
from orderlens.sources.reports import read_report, write_report
from orderlens.sources.spreadsheets import write_spreadsheet

# File names of the reports for spreadsheet programs.
SPREADSHEETS = {
    "model_comparison": "model_metrics.csv",
    "sample_predictions": "sample_predictions.csv",
    "confusion_matrix": "confusion_matrix.csv",
    "diagnose_by_prediction": "diagnostic_by_prediction.csv",
    "diagnose_by_lateness": "diagnostic_late_delivery.csv",
    "diagnose_by_delivery_speed": "diagnostic_delivery_group.csv",
}


class SatisfactionRun:
    """Holds the prepared split, the fitted models and their test predictions."""

    def __init__(self, features: DataFrame, seed: int = 42):
        self.split = C.prepare_split(features, seed=seed)
        self.models: dict[str, PipelineModel] = {}
        self.scored: dict[str, DataFrame] = {}
        self._comparison: DataFrame | None = None
        self._compared: tuple[str, ...] = ()

    def fit(self, name: str, **params) -> PipelineModel:
        """Fit one named classifier with its default settings (or ``params``) on train rows."""
        if name not in self.models:
            model = C.fit_classifier(self.split, C.MODELS[name](**params))
            self.models[name] = model
            scored = C.score_prepared(model, self.split.test).drop("features").persist(StorageLevel.MEMORY_AND_DISK)
            self.scored[name] = scored
        return self.models[name]

    def fit_all(self, names: Iterable[str] = tuple(C.MODELS)) -> None:
        for name in names:
            self.fit(name)

    def predictions(self, name: str) -> DataFrame:
        """order_id, label, prediction, probability_1 of one model on the test rows."""
        self.fit(name)
        return C.test_predictions(self.scored[name])

    def comparison(self) -> DataFrame:
        """One row per fitted model, best first; evaluated once per set of fitted models."""
        names = tuple(self.scored)
        if self._comparison is None or self._compared != names:
            table = E.compare_models({n: C.test_predictions(s) for n, s in self.scored.items()})
            self._comparison = table.persist(StorageLevel.MEMORY_AND_DISK)
            self._compared = names
        return self._comparison

    def best_name(self) -> str:
        return self.comparison().select("model").first()["model"]

    def best_model(self) -> PipelineModel:
        return self.models[self.best_name()]

    def best_scored(self) -> DataFrame:
        return self.scored[self.best_name()]

    def save_best(self, folder: str) -> str:
        """Save the best model as the newest version under ``folder``; return its path."""
        return C.save_model(self.best_model(), folder)

    def reports(self) -> dict[str, DataFrame]:
        """The comparison and five tables describing the best model's test rows."""
        best = self.best_scored()
        return {
            "model_comparison": self.comparison(),
            "sample_predictions": E.sample_predictions(best),
            "confusion_matrix": E.confusion_matrix(best),
            "diagnose_by_prediction": E.diagnose_by_prediction(best),
            "diagnose_by_lateness": E.diagnose_by_lateness(best),
            "diagnose_by_delivery_speed": E.diagnose_by_delivery_speed(best),
        }

    def write_reports(self, folder: str) -> dict[str, str]:
        """Write every report as a headered CSV folder below ``folder``; return their paths."""
        paths = {}
        for name, df in self.reports().items():
            paths[name] = write_report(df, f"{folder.rstrip('/')}/{name}")
        return paths

    def write_spreadsheets(self, folder: str) -> list[str]:
        """Write every report as one CSV file in ``folder`` for spreadsheet programs; return their paths."""
        return [write_spreadsheet(df, f"{folder.rstrip('/')}/{SPREADSHEETS[name]}") for name, df in self.reports().items()]

    def release(self) -> None:
        if self._comparison is not None:
            self._comparison.unpersist()
        for s in self.scored.values():
            s.unpersist()
        self.split.release()


def written_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """report, path, rows for each written report, counted by reading the folders back."""
    parts = [
        read_report(spark, p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(p).alias("path"), "rows"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out
