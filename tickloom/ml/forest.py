"""Random forest training and scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col

from tickloom.errors import NoDataError
from tickloom.functions.labels import (
    PROBABILITY_COLUMNS,
    SIGNALS,
    encode_label,
    decode_label,
)
from tickloom.ml.examples import (
    PARTITIONS,
    SEED,
    balanced_weight,
    count_by_class,
    room_for_fit,
)
from tickloom.operators.features import FEATURES

ALGORITHM = "RandomForest"

PARTITIONS_SETTING = "spark.tickloom.forest.partitions"

SCORE_COLUMNS = ("predicted_signal", *PROBABILITY_COLUMNS.values(), "confidence")

# At most this many tree levels are recomputed after an executor is lost.
_LEVELS_PER_CHECKPOINT = 6

# Caching node ids cuts training time by a fifth, but nearly triples memory usage and adds checkpoints, so a large
# fit would spill to disk. The resulting trees are the same either way.
_MAX_ROWS_WITH_NODE_CACHE = 1_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    MLlib only splits a feature at the boundaries of its `bins` quantile bins. The default of 32 is too coarse for the
    two RSI thresholds; 256 is more accurate and no slower, because nodes become pure sooner.

    Like the seed, the partition count of the examples determines the bootstrap samples, so it is never derived from
    the cluster size. There is one partition per 250,000 examples, with `partitions` as the minimum.
    """

    trees: int = 100
    max_depth: int = 10
    min_leaf: int = 5
    seed: int = SEED
    bins: int = 256
    partitions: int = PARTITIONS

    def as_params(self) -> dict[str, object]:
        """Return the settings keyed by the parameter names used to track and compare training runs."""
        return {
            "n_estimators": self.trees,
            "max_depth": self.max_depth,
            "min_samples_split": 2 * self.min_leaf,
            "min_samples_leaf": self.min_leaf,
            "random_state": self.seed,
            "class_weight": "balanced",
            "max_bins": self.bins,
            "partitions": self.partitions,
        }


DEFAULT_FOREST = ForestSettings()


def get_session_forest_settings(spark: SparkSession) -> ForestSettings:
    """Return the default settings, taking the minimum partition count from the session's `PARTITIONS_SETTING` if set.

    Raises:
        ValueError: if the setting is not a positive integer.
    """
    value = spark.conf.get(PARTITIONS_SETTING, str(PARTITIONS))
    if not value.isdecimal() or int(value) < 1:
        raise ValueError(
            f"{PARTITIONS_SETTING} must be a positive whole number, not {value!r}"
        )
    return replace(DEFAULT_FOREST, partitions=int(value))


def fit_forest(
    rows: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    features: Sequence[str] = FEATURES,
    target: str = "signal",
) -> PipelineModel:
    """Fit a random forest with class weights balanced over `rows`. The returned pipeline stores its feature names.

    Raises:
        NoDataError: if there are no training rows.
    """
    class_sizes = count_by_class(rows, target)
    if not class_sizes:
        raise NoDataError("there is no row to train on")
    # Declaring all classes saves MLlib a pass over the data and gives probability 0 to any class missing from `rows`.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(SIGNALS)}}
    weighted = rows.select(
        *features,
        encode_label(target).cast("double").alias("label", metadata=label_metadata),
        balanced_weight(class_sizes, target).alias("_weight"),
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="_vector")
    forest = RandomForestClassifier(
        featuresCol="_vector",
        weightCol="_weight",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy=str(math.isqrt(len(features))),
        maxBins=settings.bins,
        seed=settings.seed,
        cacheNodeIds=sum(class_sizes.values()) <= _MAX_ROWS_WITH_NODE_CACHE,
        checkpointInterval=_LEVELS_PER_CHECKPOINT,
    )
    with room_for_fit(rows.sparkSession, sum(class_sizes.values())):
        model = forest.fit(assembler.transform(weighted))
    model.setProbabilityCol("_probabilities").setRawPredictionCol("").setPredictionCol(
        ""
    )
    return PipelineModel([assembler, model])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `SCORE_COLUMNS`: the predicted class, per-class probabilities, and the highest one as `confidence`."""
    scored = model.transform(rows).select(
        *rows.columns, vector_to_array("_probabilities").alias("_probabilities")
    )
    probabilities = col("_probabilities")
    confidence = array_max(probabilities)
    return scored.select(
        *rows.columns,
        decode_label(array_position(probabilities, confidence) - 1).alias(
            "predicted_signal"
        ),
        *(
            probabilities[class_idx].alias(name)
            for class_idx, name in enumerate(PROBABILITY_COLUMNS.values())
        ),
        confidence.alias("confidence"),
    )


def get_model_features(model: PipelineModel) -> list[str]:
    """Return the model's input columns in feature vector order."""
    return model.stages[0].getInputCols()


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return normalized Gini feature importances in descending order, breaking ties by name.

    If the forest has no splits, such as when trained on a single class, all features get equal importance.
    """
    features = get_model_features(model)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    if not any(importances):
        importances = [1 / len(features)] * len(features)
    return dict(
        sorted(zip(features, importances), key=lambda item: (-item[1], item[0]))
    )
