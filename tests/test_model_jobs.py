"""Tests for model training, registry, scoring and promotion, using small random forests."""

import json
from dataclasses import replace

import pytest

from tests.builders import day, collect_rows
from tickloom.errors import NoDataError
from tickloom.jobs.full_run import run_all
from tickloom.ml.forest import ForestSettings, score
from tickloom.sources.datasets import read_table
from tickloom.store import Store
from tickloom.tables import (
    JOB_RUNS,
    MODEL_PREDICTIONS,
    MODEL_VERSIONS,
    QUOTE_FEED,
    RSI_WEEKLY,
    RUN_CONFUSION,
    TRAINING_RUNS,
)

SMALL_FOREST = ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def weekly(spark, small_data):
    return read_table(spark, small_data, RSI_WEEKLY)


@pytest.fixture(scope="module")
def trained_store(spark, tmp_path_factory):
    return Store(spark, str(tmp_path_factory.mktemp("trained")))


def test_failed_stage_stops_pipeline_and_stages_run_independently(
    spark, store, small_data
):
    feed_df = read_table(spark, small_data, QUOTE_FEED)
    with pytest.raises(NoDataError):
        run_all(store, feed_df, None, day("2019-01-01"))
    assert run_all(store, feed_df, None, day("2022-01-09"), stages=["ingest"]) is None
    assert (
        run_all(store, feed_df.limit(0), None, day("2022-01-09"), stages=["weekly"])
        is None
    )
    assert [
        row[1:]
        for row in collect_rows(store[JOB_RUNS].read(), "id", "job_name", "status")
    ] == [
        ("fetch_market_data", "FAILED"),
        ("fetch_market_data", "SUCCESS"),
        ("weekly_signals", "SUCCESS"),
    ]
