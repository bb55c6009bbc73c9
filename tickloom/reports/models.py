"""Reports on model features and predictions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    zip_with,
)

from tickloom.functions.labels import is_known_signal
from tickloom.functions.payloads import parse_json_number_map, max_map_value
from tickloom.operators.features import FEATURES
from tickloom.operators.joins import asof_join
from tickloom.operators.ordering import last_per_key
from tickloom.reports.market import SKETCH_ACCURACY
from tickloom.session import checkpoint_rows

MODEL_KEY = ("model_name", "model_version")

_DECILES = 10


def confusion_counts(predictions: DataFrame, weekly: DataFrame) -> DataFrame:
    """Count each model's logged predictions by `actual` and `predicted` class, excluding unknown classes."""
    labelled = _join_actual_labels(predictions, weekly).filter(
        is_known_signal("actual") & is_known_signal("predicted")
    )
    return labelled.groupBy(*MODEL_KEY, "actual", "predicted").agg(
        F.sum("count").alias("pairs")
    )


def prediction_accuracy(predictions: DataFrame, weekly: DataFrame) -> DataFrame:
    """Count each model's logged predictions and compute accuracy over those comparable with a stored label."""

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_evaluable = is_known_signal("actual") & is_known_signal("predicted")
    paired = sum_counts_where(is_evaluable)
    correct = sum_counts_where(is_evaluable & (col("actual") == col("predicted")))
    return (
        _join_actual_labels(predictions, weekly)
        .groupBy(*MODEL_KEY)
        .agg(
            F.sum("count").alias("predictions"),
            paired.alias("paired"),
            correct.alias("correct"),
            try_divide(correct, paired).alias("accuracy"),
        )
    )


def recent_predictions(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently written predictions with their confidence, parsing only those rows' payloads."""
    latest = predictions.orderBy(desc("created_at"), desc("id")).limit(limit)
    confidence = F.round(
        max_map_value(parse_json_number_map("probabilities")), 4
    ).alias("confidence")
    entry = struct(
        "created_at", "id", "ticker", "prediction_date", "prediction", confidence
    )
    sorted_entries = latest.agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    numbered = sorted_entries.select(posexplode("entries").alias("index", "entry"))
    return numbered.select((col("index") + 1).alias("position"), "entry.*").drop(
        "created_at"
    )


def signals_with_model_confidence(
    signals: DataFrame, predictions: DataFrame
) -> DataFrame:
    """As-of join each rule-based signal to its ticker's latest prediction, adding that signal's probability."""
    deduplicated = last_per_key(
        _with_week_start(predictions), ["ticker", "week_start"], by=["id"]
    ).select(
        "ticker",
        "week_start",
        col("id").alias("prediction_id"),
        "prediction",
        "probabilities",
    )
    signal_columns = ("id", "ticker", "signal_date", "signal")
    return asof_join(
        signals.select(*signal_columns), deduplicated, "signal_date", "week_start"
    ).select(
        *signal_columns,
        "prediction_id",
        "prediction",
        datediff("signal_date", "week_start").alias("age_days"),
        parse_json_number_map("probabilities")[col("signal")].alias("model_confidence"),
    )


def stale_predictions(predictions: DataFrame, weekly: DataFrame) -> DataFrame:
    """Return the weeks that were updated after their latest prediction and need rescoring."""
    join_keys = ["ticker", "week_start"]
    latest = last_per_key(
        _with_week_start(predictions), join_keys, by=["created_at", "id"]
    )
    joined = latest.join(
        weekly.select(*join_keys, "rsi", "signal", "updated_at"), join_keys
    )
    return joined.filter(col("updated_at") > col("created_at")).select(
        *join_keys,
        col("id").alias("prediction_id"),
        "prediction",
        parse_json_number_map("features")["rsi"].alias("logged_rsi"),
        "rsi",
        "signal",
    )


def feature_quantiles(
    examples: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of each feature per class. Only sketches are shuffled."""
    quantile_levels = [percentile / 100 for percentile in percentiles]
    class_quantiles = examples.groupBy("signal").agg(
        count("*").alias("examples"),
        *(
            percentile_approx(name, quantile_levels, SKETCH_ACCURACY).alias(name)
            for name in FEATURES
        ),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "percentile", "value"
    )
    return (
        class_quantiles.unpivot(
            ["signal", "examples"], list(FEATURES), "feature", "values"
        )
        .select("*", by_percentile)
        .select("signal", "feature", "percentile", "examples", "value")
    )


def feature_drift(features: DataFrame, training_cutoff: date) -> DataFrame:
    """Measure each feature's drift from the training baseline for each quarter after `training_cutoff`.

    `psi` is the population stability index over the training deciles, with additive smoothing of 0.5 per bin to
    avoid empty bins. By convention, below 0.1 is stable, and above 0.25 calls for retraining.
    """
    is_training = col("week_start") <= lit(training_cutoff)
    # A null quarter_start identifies the training baseline.
    weeks = features.select(
        when(~is_training, trunc("week_start", "quarter")).alias("quarter_start"),
        *FEATURES,
    )
    is_baseline = col("quarter_start").isNull()
    quantile_levels = [decile / _DECILES for decile in range(1, _DECILES)]
    bin_edges = weeks.filter(is_baseline).approxQuantile(
        list(FEATURES), quantile_levels, 1 / SKETCH_ACCURACY
    )
    deciles = {
        name: sum(((col(name) > edge).cast("int") for edge in edges), lit(0))
        for name, edges in zip(FEATURES, bin_edges)
    }
    smoothed = (
        (count_if(col("decile") == n) + 0.5) / (count("*") + _DECILES / 2)
        for n in range(_DECILES)
    )
    histograms = checkpoint_rows(
        weeks.withColumns(deciles)
        .unpivot("quarter_start", list(FEATURES), "feature", "decile")
        .groupBy("feature", "quarter_start")
        .agg(count("*").alias("weeks"), array(*smoothed).alias("shares"))
    )
    baseline = histograms.filter(is_baseline).select(
        "feature", col("shares").alias("expected")
    )
    terms = zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term).alias("psi")
    return (
        histograms.filter(~is_baseline)
        .join(baseline, "feature")
        .select("feature", "quarter_start", "weeks", psi)
    )


def _with_week_start(predictions: DataFrame) -> DataFrame:
    """Derive `week_start` from `prediction_date`, which identifies the scored week."""
    return predictions.withColumn("week_start", col("prediction_date").cast("date"))


def _join_actual_labels(predictions: DataFrame, weekly: DataFrame) -> DataFrame:
    """Left join predictions to their week's stored label. Reruns are pre-aggregated to avoid join skew."""
    join_keys = ["ticker", "week_start"]
    counts = (
        _with_week_start(predictions)
        .groupBy(*MODEL_KEY, *join_keys, col("prediction").alias("predicted"))
        .count()
    )
    return counts.join(
        weekly.select(*join_keys, col("signal").alias("actual")), join_keys, "left"
    )
