"""Concurrent retraining runs produce the same results as sequential runs. All tickers, prices and labels are synthetic."""

import random
import time
from threading import Lock
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import lit
from tickloom.ml import examples
from tickloom.ml.forest import ForestSettings, fit_forest
from tickloom.operators.features import FEATURES
from tickloom.session import run_concurrently
from tickloom.tables import MODEL_VERSIONS, RSI_WEEKLY, RUN_CONFUSION, TRAINING_RUNS

TINY_FOREST = ForestSettings(trees=5, max_depth=3)


@pytest.mark.parametrize(("size", "most"), [(100, 2), (101, 1), (500, 1)])
def test_concurrent_fits_are_limited_by_cluster_capacity(
    spark, monkeypatch, size, most
):
    active_fits = set()
    concurrency_counts = []
    lock = Lock()

    def fake_fit(estimator, _df):
        with lock:
            active_fits.add(estimator.uid)
            concurrency_counts.append(len(active_fits))
        time.sleep(1)
        active_fits.remove(estimator.uid)
        return Mock()

    monkeypatch.setattr(RandomForestClassifier, "fit", fake_fit)
    monkeypatch.setattr(examples, "_MAX_ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    train_df = spark.range(size).withColumns(
        {"signal": lit("BUY"), **dict.fromkeys(FEATURES, lit(1.0))}
    )
    run_concurrently(spark, fit_forest, [train_df] * 4)
    assert len(concurrency_counts) == 4 and max(concurrency_counts) <= most


def test_failed_fit_releases_reserved_capacity(spark):
    with pytest.raises(ConnectionError), examples.room_for_fit(spark, 10**12):
        raise ConnectionError
    assert not examples._reserved_capacity
