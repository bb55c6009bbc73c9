"""Compare every plan with an exact result to its reference SQL, on generated and edge-case datasets."""

import math
from collections import defaultdict

import pytest

from tests.compare import assert_matches_sql, run_sql
from tickloom.operators.features import FEATURES
from tickloom.plans import (
    common_sql,
    ingest,
    ingest_sql,
    models,
    reports,
    reports_sql,
)

DATASETS = ["small_data", "awkward_data"]


@pytest.fixture(params=DATASETS)
def data(request):
    return request.getfixturevalue(request.param)


def test_upsert_preserves_existing_ids_and_assigns_unique_new_ids(spark, data):
    bars_df = ingest.upsert_daily_bars(spark, data)
    assert_matches_sql(bars_df.drop("id"), ingest_sql.BARS_AFTER_FEED_MERGE, data)
    existing_df = bars_df.filter("action <> 'inserted'").select("id", "ticker", "date")
    assert_matches_sql(existing_df, "SELECT id, ticker, date FROM market_data", data)
    assert bars_df.select("id").dropna().distinct().count() == bars_df.count()


def test_run_log_records_outcome_of_each_run(spark, data):
    log_df = ingest.ingest_run_log(spark, data)
    assert_matches_sql(
        log_df.drop("error_message", "execution_time_seconds"),
        ingest_sql.INGEST_OUTCOMES,
        data,
    )
    for entry in log_df.collect():
        assert bool(entry.error_message) == (entry.status == "FAILED")
        assert entry.execution_time_seconds >= 0


def test_feature_quantiles_are_within_one_percent_rank_error(spark, medium_data):
    values = defaultdict(list)
    for example in run_sql(common_sql.EXAMPLES, medium_data).to_pylist():
        for feature in FEATURES:
            values[example["signal"], feature].append(example[feature])
    quantiles = models.approx_feature_quantiles(spark, medium_data).collect()
    assert len(quantiles) == 5 * len(values)
    for row in quantiles:
        assert row.examples == len(values[row.signal, row.feature])
        assert_near_quantile(
            row.value, values[row.signal, row.feature], row.percentile / 100
        )


def test_rsi_bands_are_within_one_percent_rank_error(spark, data):
    sql = "SELECT week_start, list(CAST(rsi AS DOUBLE)) AS rsi FROM rsi_weekly WHERE rsi IS NOT NULL GROUP BY ALL"
    rsi_by_week = {
        row["week_start"]: row["rsi"] for row in run_sql(sql, data).to_pylist()
    }
    bands = reports.approx_weekly_rsi_bands(spark, data).collect()
    assert {row.week_start: row.tickers for row in bands} == {
        week: len(rsi) for week, rsi in rsi_by_week.items()
    }
    for row in bands:
        for percentile in (10, 50, 90):
            assert_near_quantile(
                row[f"rsi_p{percentile}"], rsi_by_week[row.week_start], percentile / 100
            )


def test_feed_summary_is_within_five_percent(spark, medium_data):
    exact = {
        row["period"]: row
        for row in run_sql(reports_sql.EXACT_FEED_SUMMARY, medium_data).to_pylist()
    }
    summary = reports.approx_feed_summary(spark, medium_data).collect()
    assert {row.period: row.deliveries for row in summary} == {
        key: row["deliveries"] for key, row in exact.items()
    }
    for row in summary:
        assert row.tickers == pytest.approx(
            exact[row.period]["tickers"], rel=0.05, abs=2
        )
        assert row.bars == pytest.approx(exact[row.period]["bars"], rel=0.05, abs=2)


def assert_near_quantile(estimate, values, quantile):
    sorted_values, size = sorted(values), len(values)
    min_rank = max(math.floor((quantile - 0.01) * size), 1)
    max_rank = min(math.ceil((quantile + 0.01) * size) + 1, size)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )
