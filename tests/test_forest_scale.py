"""Tests that per-task memory in tree training stays bounded as the data grows. All tickers and prices are synthetic."""

import time
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tests.builders import (
    make_arrow_table,
    make_df,
    reference_signal,
    make_quote,
    nth_sunday,
    make_weekly_bar,
)
from tickloom.jobs.full_run import run_all
from tickloom.ml import examples
from tickloom.tables import QUOTE_FEED, RSI_WEEKLY


class FitReached(BaseException):
    """Raised to abort a plan at its first fit, without being caught and logged as a job failure."""


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write a dataset with 360 examples, half of them before 2021, and return its path."""
    data_dir = tmp_path_factory.mktemp("weeks")
    rsi_by_key = {
        (f"T{t}", nth_sunday(n)): (7 * t + 13 * n) % 100
        for t in range(10)
        for n in range(-19, 18)
    }
    weekly_bars = [
        make_weekly_bar(*key, rsi=rsi, signal=reference_signal(rsi))
        for key, rsi in rsi_by_key.items()
    ]
    pq.write_table(
        make_arrow_table(RSI_WEEKLY, weekly_bars), data_dir / "rsi_weekly.parquet"
    )
    return str(data_dir)


@pytest.fixture
def first_fit(monkeypatch):
    """Return a helper that captures the estimator and partition count of a job's first forest fit, at 30 rows per partition."""

    def abort_fit(estimator, df):
        raise FitReached(estimator, df.rdd.getNumPartitions())

    def run_until_fit(job, *args):
        with pytest.raises(FitReached) as exc_info:
            job(*args)
        return exc_info.value.args

    monkeypatch.setattr(examples, "_MAX_ROWS_PER_PARTITION", 30)
    monkeypatch.setattr(RandomForestClassifier, "fit", abort_fit)
    return run_until_fit


@pytest.fixture
def overlaps(monkeypatch):
    """Record the concurrency as each fit starts, on a cluster that one fit saturates. Each fit trains a single stump."""
    active_fits = set()
    concurrency_counts = []
    lock = Lock()

    def patch_fit(estimator_cls, num_trees_param):
        original_fit = estimator_cls.fit

        def tracked_fit(estimator, df):
            with lock:
                active_fits.add(estimator.uid)
                concurrency_counts.append(len(active_fits))
            time.sleep(0.1)
            model = original_fit(
                estimator.setParams(maxDepth=1, **{num_trees_param: 1}), df
            )
            active_fits.remove(estimator.uid)
            return model

        monkeypatch.setattr(estimator_cls, "fit", tracked_fit)

    patch_fit(RandomForestClassifier, "numTrees")
    patch_fit(GBTClassifier, "maxIter")
    monkeypatch.setattr(examples, "_MAX_ROWS_PER_PARTITION", 100)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    return concurrency_counts


@pytest.mark.parametrize(
    ("size", "fits"), [(0, 6), (1_000, 6), (1_000_000, 3), (50_000_000, 1)]
)
def test_fit_parallelism_is_limited_by_cluster_capacity(spark, monkeypatch, size, fits):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    assert examples.get_fit_parallelism(spark, size) == fits


def test_full_run_scales_partition_count_with_input_size(spark, store, first_fit):
    quotes = [
        make_quote(100 * t + n, f"T{t}", nth_sunday(n), 10 + n % 3)
        for t in range(21)
        for n in range(40, 51)
    ]
    assert (
        first_fit(
            run_all, store, make_df(spark, QUOTE_FEED, quotes), None, nth_sunday(52)
        )[1]
        == 7
    )
