"""Gradient-boosted trees as an alternative to the random forest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, lit, struct

from tickloom.ml.examples import (
    SEED,
    balanced_weight,
    count_by_class,
    get_fit_parallelism,
)
from tickloom.operators.features import FEATURES
from tickloom.session import run_concurrently

ALGORITHM = "BoostedTrees"


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters shared by the per-class boosters."""

    trees: int = 10
    max_depth: int = 3
    learning_rate: float = 0.3
    seed: int = SEED
    bins: int = 256

    def as_params(self) -> dict[str, object]:
        """Return the settings keyed by the parameter names used to track and compare training runs."""
        return {
            "n_estimators": self.trees,
            "max_depth": self.max_depth,
            "learning_rate": self.learning_rate,
            "random_state": self.seed,
            "class_weight": "balanced",
            "max_bins": self.bins,
        }


DEFAULT_BOOSTING = BoostingSettings()


@dataclass(frozen=True)
class BoostedModel:
    """A one-vs-rest classifier with one binary booster per class.

    MLlib's boosting only supports binary labels, and PySpark's `OneVsRest` scores row by row in Python. This class
    keeps scoring in the JVM.
    """

    assembler: VectorAssembler
    boosters: Mapping[str, GBTClassificationModel]

    def predict(
        self, rows: DataFrame, output_col: str = "predicted_signal"
    ) -> DataFrame:
        """Add `output_col` with the class whose booster has the highest margin."""
        scored = self.assembler.transform(rows)
        class_margins = []
        for signal, booster in self.boosters.items():
            scored = booster.transform(scored)
            margin = vector_to_array(booster.getRawPredictionCol())[1]
            class_margins.append(
                struct(margin.alias("margin"), lit(signal).alias("signal"))
            )
        return scored.select(
            *rows.columns, array_max(array(*class_margins))["signal"].alias(output_col)
        )


def fit_boosted(
    rows: DataFrame,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    features: Sequence[str] = FEATURES,
) -> BoostedModel:
    """Fit one booster per class in `rows` with balanced class weights, concurrently if cluster capacity allows."""
    class_sizes = count_by_class(rows)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_vector")
    weighted = assembler.transform(rows).select(
        "_vector", "signal", balanced_weight(class_sizes).alias("_weight")
    )

    def fit_booster(signal: str) -> GBTClassificationModel:
        booster = GBTClassifier(
            featuresCol="_vector",
            weightCol="_weight",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            maxBins=settings.bins,
            seed=settings.seed,
        )
        model = booster.fit(
            weighted.withColumn("label", (col("signal") == signal).cast("double"))
        )
        return (
            model.setRawPredictionCol(f"_margin_{signal}")
            .setProbabilityCol("")
            .setPredictionCol("")
        )

    spark = rows.sparkSession
    boosters = run_concurrently(
        spark,
        fit_booster,
        class_sizes,
        get_fit_parallelism(spark, sum(class_sizes.values())),
    )
    return BoostedModel(assembler, dict(zip(class_sizes, boosters)))
