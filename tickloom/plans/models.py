"""Plans for logged training runs, model versions and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tickloom.ml import evaluation, registry, tracking
from tickloom.ml.examples import build_labelled_examples
from tickloom.operators import predictions
from tickloom.operators.features import compute_weekly_features
from tickloom.plans.trial import trial_store
from tickloom.reports import models
from tickloom.sources.datasets import read_table, read_tables
from tickloom.store import Store
from tickloom.tables import (
    MODEL_PREDICTIONS,
    MODEL_VERSIONS,
    RSI_WEEKLY,
    RUN_METRICS,
    RUN_PARAMS,
    TRADING_SIGNALS,
    TRAINING_RUNS,
)


def register_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register pending models from finished runs and return the registry with new versions flagged."""
    store = trial_store(spark, data_dir, MODEL_VERSIONS)
    registry.register_pending(store, read_table(spark, data_dir, TRAINING_RUNS))
    versions = store[MODEL_VERSIONS].read(provenance=True)
    return versions.select(
        *MODEL_VERSIONS.columns, isnotnull("registered_at").alias("added")
    )


def resolve_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model name to the model that scoring would load, with the fallback tier that selected it."""
    return registry.resolve_models(
        *read_tables(spark, data_dir, MODEL_VERSIONS, TRAINING_RUNS)
    )


def training_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all training run parameters and metrics to two long-format tables and return their union."""
    store = Store.scratch(spark)
    tracking.record_entries(store, read_table(spark, data_dir, TRAINING_RUNS))
    return tracking.run_entries(store[RUN_PARAMS].read(), store[RUN_METRICS].read())


def best_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three runs per experiment by test accuracy."""
    return tracking.best_runs(
        *read_tables(spark, data_dir, TRAINING_RUNS, MODEL_VERSIONS)
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy against the stored weekly labels."""
    return models.prediction_accuracy(
        *read_tables(spark, data_dir, MODEL_PREDICTIONS, RSI_WEEKLY)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model version's confusion matrix from logged predictions, including zero-count cells."""
    counts = models.confusion_counts(
        *read_tables(spark, data_dir, MODEL_PREDICTIONS, RSI_WEEKLY)
    )
    return evaluation.confusion_matrix(counts, models.MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's precision, recall and F1 per class, with macro and weighted averages."""
    return evaluation.classification_report(
        confusion_matrix(spark, data_dir), models.MODEL_KEY
    )


def unpack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the prediction log's JSON payloads into typed columns."""
    prediction_log = read_table(spark, data_dir, MODEL_PREDICTIONS)
    return predictions.unpack_predictions(
        prediction_log.drop(*models.MODEL_KEY, "created_at")
    )


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently written predictions with their confidence."""
    return models.recent_predictions(read_table(spark, data_dir, MODEL_PREDICTIONS))


def signals_with_model_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule-based signal with its probability from the ticker's latest prediction as of that date."""
    return models.signals_with_model_confidence(
        *read_tables(spark, data_dir, TRADING_SIGNALS, MODEL_PREDICTIONS)
    )


def stale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions whose weekly row was updated after scoring."""
    return models.stale_predictions(
        *read_tables(spark, data_dir, MODEL_PREDICTIONS, RSI_WEEKLY)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature by class."""
    return models.feature_quantiles(
        build_labelled_examples(read_table(spark, data_dir, RSI_WEEKLY))
    )


def feature_drift(
    spark: SparkSession, data_dir: str, training_cutoff: date = date(2020, 12, 31)
) -> DataFrame:
    """Measure each feature's distribution drift by quarter after the training cutoff."""
    return models.feature_drift(
        compute_weekly_features(read_table(spark, data_dir, RSI_WEEKLY)),
        training_cutoff,
    )
