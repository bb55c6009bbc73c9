"""Tests for train/test splitting, class weighting, evaluation and model fitting."""

import math
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from tests.builders import day, make_df, collect_rows, nth_sunday, make_weekly_bar
from tests.compare import assert_same_rows
from tickloom.errors import NoDataError
from tickloom.functions.labels import SIGNALS
from tickloom.ml.examples import (
    balanced_weight,
    compute_holdout_sizes,
    prepare_training_set,
    stratified_split,
)
from tickloom.ml.forest import ForestSettings, fit_forest, score
from tickloom.operators.features import FEATURES
from tickloom.reports.models import feature_drift
from tickloom.session import create_local_df
from tickloom.sources.datasets import read_table
from tickloom.tables import RSI_WEEKLY

SMALL_FOREST = ForestSettings(trees=10, max_depth=4)


@settings(database=None)
@given(st.dictionaries(st.sampled_from(SIGNALS), st.integers(1, 10**13), min_size=1))
def test_holdout_sizes_sum_to_target_and_preserve_class_proportions(class_counts):
    total = sum(class_counts.values())
    holdout_sizes = compute_holdout_sizes(class_counts)
    target_size = -(-total // 5)
    assert sum(holdout_sizes.values()) == target_size
    assert all(
        holdout_sizes[signal] - target_size * count // total in (0, 1)
        for signal, count in class_counts.items()
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    weekly_bars = [
        make_weekly_bar(f"T{n % 13}", nth_sunday(n // 13), signal=SIGNALS[1 + n % 2])
        for n in range(130)
    ]
    examples = make_df(spark, RSI_WEEKLY, weekly_bars).select(
        "ticker", "week_start", "signal"
    )
    split = stratified_split(examples)
    assert collect_rows(split.filter("split = 'test'").groupBy("signal").count()) == [
        ("NEUTRAL", 13),
        ("SELL", 13),
    ]
    assert_same_rows(
        stratified_split(examples.repartition(7).sortWithinPartitions(desc("ticker"))),
        split,
    )
    assert collect_rows(stratified_split(examples, seed=1)) != collect_rows(split)


def test_balanced_weights_equalize_class_totals(spark):
    weights = create_local_df(
        spark, [(signal,) for signal in SIGNALS], "signal string"
    ).select(
        "signal", balanced_weight({"BUY": 2, "NEUTRAL": 5, "SELL": 3}).alias("weight")
    )
    assert [weight for _, weight in collect_rows(weights)] == pytest.approx(
        [10 / 6, 10 / 15, 10 / 9]
    )


@pytest.fixture(scope="module")
def training_set(spark, small_data):
    return prepare_training_set(read_table(spark, small_data, RSI_WEEKLY))


@pytest.mark.parametrize("unseen", ["BUY", "SELL"])
def test_class_unseen_in_training_has_zero_probability(training_set, unseen):
    model = fit_forest(training_set.train.filter(col("signal") != unseen), SMALL_FOREST)
    for row in score(model, training_set.rows).collect():
        assert row[f"prob_{unseen.lower()}"] == 0 and row.predicted_signal != unseen


def test_fit_is_independent_of_input_partitioning(spark, small_data, training_set):
    repartitioned = prepare_training_set(
        read_table(spark, small_data, RSI_WEEKLY).repartition(5)
    )
    assert_same_rows(
        *(
            score(fit_forest(data.train, SMALL_FOREST), data.rows)
            for data in (training_set, repartitioned)
        )
    )


def test_no_usable_examples_raises_no_data_error(spark):
    with pytest.raises(NoDataError):
        prepare_training_set(
            make_df(
                spark,
                RSI_WEEKLY,
                [
                    make_weekly_bar("A", nth_sunday(0)),
                    make_weekly_bar("A", nth_sunday(1), signal="HOLD"),
                ],
            )
        )


def test_psi_is_zero_without_drift_and_matches_formula_with_drift(spark):
    def make_quarter_rows(week_start, rsi_fn):
        return [(day(week_start), rsi_fn(n), *[float(n % 7)] * 4) for n in range(100)]

    rows = (
        make_quarter_rows("2020-12-27", float)
        + make_quarter_rows("2021-01-03", float)
        + make_quarter_rows("2021-04-04", lambda n: 1000.0)
    )
    features = create_local_df(
        spark,
        rows,
        ", ".join(["week_start date", *(f"{name} double" for name in FEATURES)]),
    )
    drift_rows = feature_drift(features, day("2020-12-31")).collect()
    drift = {(row.feature, row.quarter_start.month): row.psi for row in drift_rows}
    expected = sum(
        (proportion - 0.1) * math.log(proportion / 0.1)
        for proportion in [0.5 / 105] * 9 + [100.5 / 105]
    )
    assert drift.pop(("rsi_normalized", 4)) == pytest.approx(expected)
    assert list(drift.values()) == [0] * 9
    assert feature_drift(features, day("2000-01-01")).isEmpty()
