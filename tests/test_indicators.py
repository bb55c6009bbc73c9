import random
from datetime import timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    make_bar,
    day,
    make_df,
    reference_rsi,
    collect_rows,
    nth_sunday,
    collect_values,
    make_weekly_bar,
)
from tickloom.functions.rsi import RsiRule
from tickloom.operators.features import (
    compute_latest_features,
    preceding_weeks_window_sql,
    compute_weekly_features,
)
from tickloom.operators.indicators import compute_weekly_rsi, with_macd, with_rsi
from tickloom.operators.ordering import sort_series
from tickloom.operators.series import apply_per_series
from tickloom.operators.smoothing import AverageSpec, with_recursive_averages
from tickloom.tables import MARKET_DATA, RSI_WEEKLY

# Computed with exact fractions. Columns: close, volume, RSI, signal, volume ratio, price vs. moving average, volatility, momentum.
WORKED_EXAMPLE = [
    (100, 1000, 0.00, "BUY", None, None, None, None),
    (102, 1200, 100.00, "SELL", 1.200000, 1.020000, 0.020000, 100.00),
    (101, 800, 65.00, "NEUTRAL", 0.727273, 1.000000, 0.014002, -35.00),
    (104, 1000, 83.57, "SELL", 1.000000, 1.029703, 0.009901, 18.57),
    (98, 2000, 39.00, "NEUTRAL", 2.000000, 0.963145, 0.016785, -44.57),
    (92, 1500, 24.77, "BUY", 1.200000, 0.910891, 0.024691, -14.23),
    (95, 500, 37.12, "NEUTRAL", 0.377358, 0.954774, 0.051883, 12.35),
    (99, 1000, 49.12, "NEUTRAL", 0.800000, 1.001445, 0.052684, 12.00),
    (108, 3000, 65.20, "NEUTRAL", 2.400000, 1.092288, 0.032940, 16.08),
    (120, 2500, 76.07, "NEUTRAL", 1.666667, 1.201335, 0.070581, 10.87),
    (135, 1000, 83.15, "SELL", 0.571429, 1.324828, 0.105124, 7.08),
    (130, 1750, 75.17, "NEUTRAL", 0.933333, 1.233397, 0.134965, -7.98),
]


def make_daily_series(spark, closes_by_ticker):
    rows = [
        make_bar(ticker, day("1950-01-01") + timedelta(days=offset), close)
        for ticker, closes in closes_by_ticker.items()
        for offset, close in enumerate(closes)
    ]
    random.Random(1).shuffle(rows)
    return make_df(spark, MARKET_DATA, rows)


def test_rsi_matches_worked_example(spark):
    bars = [
        make_bar("A", nth_sunday(n), row[0]) for n, row in enumerate(WORKED_EXAMPLE)
    ]
    weekly_bars = sort_series(
        compute_weekly_rsi(make_df(spark, MARKET_DATA, bars))
    ).collect()
    assert [(round(row.rsi, 2), row.signal) for row in weekly_bars] == [
        row[2:4] for row in WORKED_EXAMPLE
    ]


def test_features_match_worked_example(spark):
    weekly_bars = [
        make_weekly_bar("A", nth_sunday(n), row[0], row[2], volume=row[1])
        for n, row in enumerate(WORKED_EXAMPLE)
    ]
    features = compute_weekly_features(make_df(spark, RSI_WEEKLY, weekly_bars))
    actual = collect_rows(
        features,
        "week_start",
        "volume_ratio",
        "price_vs_ma10",
        "volatility",
        "rsi_momentum",
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(row[4:], abs=1e-6) for row in WORKED_EXAMPLE[1:]
    ]


def test_rsi_is_zero_without_gains_and_just_under_100_for_rising_series(spark):
    series = {
        "flat": [100, 100, 100],
        "falling": [100, 99, 98],
        "rising": [100, 101, 102],
    }
    rsi = [
        value
        for _, _, value in collect_rows(
            with_rsi(make_daily_series(spark, series), "date"), "ticker", "date", "rsi"
        )
    ]
    assert rsi[:7] == [0] * 7
    assert rsi[7:] == pytest.approx([99.99999986, 99.99999993], abs=1e-8)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-100, 10**9).map(lambda cents: cents / 100), min_size=1),
        min_size=1,
        max_size=20,
    ),
    st.integers(2, 50),
    st.integers(1, 5),
)
def test_rsi_matches_reference_for_any_partitioning(
    spark, series, period, num_partitions
):
    closes = {f"T{n:02}": values for n, values in enumerate(series)}
    result = with_rsi(
        make_daily_series(spark, closes).repartition(num_partitions),
        "date",
        RsiRule(period),
    )
    rsi = [value for _, _, value in collect_rows(result, "ticker", "date", "rsi")]
    assert rsi == pytest.approx(
        [value for values in series for value in reference_rsi(values, period)],
        abs=1e-9,
    )
    assert all(0 <= value <= 100 for value in rsi)


def test_rsi_matches_reference_across_blocks_and_long_flat_period(spark):
    rng = random.Random(3)
    random_closes = [rng.randrange(1, 10**6) / 100 for _ in range(11_000)]
    closes = (
        random_closes[:6_000] + [random_closes[5_999]] * 7_000 + random_closes[6_000:]
    )
    rsi = collect_values(
        with_rsi(make_daily_series(spark, {"A": closes}), "date"), "rsi", "date"
    )
    assert rsi == pytest.approx(reference_rsi(closes), abs=1e-9)


def test_slow_ema_carries_state_across_blocks_sized_for_fast_ema(spark):
    rng = random.Random(4)
    closes = [rng.randrange(-(10**5), 10**5) / 100 for _ in range(2_000)]
    specs = {"fast": AverageSpec("close", 0.99), "slow": AverageSpec("close", 0.0005)}
    smoothed = with_recursive_averages(
        make_daily_series(spark, {"A": closes}), specs, "date"
    )
    for name, spec in specs.items():
        expected = pd.Series(closes).ewm(alpha=spec.weight, adjust=False).mean()
        assert collect_values(smoothed, name, "date") == pytest.approx(
            expected.tolist(), abs=1e-9
        )


def test_macd_of_flat_series_is_exactly_zero(spark):
    macd = with_macd(make_daily_series(spark, {"A": [1234.57] * 50}), "date")
    assert set(collect_rows(macd, "ema_fast", "ema_slow", "macd", "macd_signal")) == {
        (1234.57, 1234.57, 0, 0)
    }


def test_window_frames_exclude_null_rsi_but_include_null_volume_ratio(spark):
    weekly_bars = [
        make_weekly_bar("A", nth_sunday(0), 10, rsi=40, volume=0),
        make_weekly_bar("A", nth_sunday(1), 20, rsi=45, volume=10),
        make_weekly_bar("A", nth_sunday(2), 999, rsi=None, volume=999),
        make_weekly_bar("A", nth_sunday(9), 30, rsi=55, volume=20),
    ]
    features = compute_weekly_features(make_df(spark, RSI_WEEKLY, weekly_bars))
    assert collect_rows(
        features, "week_start", "volume_ratio", "price_vs_ma10", "rsi_momentum"
    ) == [(nth_sunday(9), 4, 2, 10)]


def test_latest_features_use_history_before_requested_weeks(spark):
    weekly_bars = make_df(
        spark,
        RSI_WEEKLY,
        [
            make_weekly_bar(ticker, nth_sunday(n), n + 1)
            for ticker in "AB"
            for n in range(5)
        ],
    )
    custom_features = {"low_water": f"min(close) {preceding_weeks_window_sql(3)}"}
    latest = compute_latest_features(
        weekly_bars, tickers="B", weeks=2, custom=custom_features
    )
    assert collect_rows(latest, "ticker", "week_start", "low_water") == [
        ("B", nth_sunday(3), 1),
        ("B", nth_sunday(4), 2),
    ]


def test_custom_feature_cannot_overwrite_existing_column(spark):
    with pytest.raises(ValueError, match="volatility"):
        compute_weekly_features(make_df(spark, RSI_WEEKLY, []), {"volatility": "0"})


def test_apply_per_series_passes_complete_ordered_series_across_arrow_batches(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    series = {f"T{length:02}": list(range(length)) for length in range(1, 30)}

    def compute_running_total(pdf):
        return pd.DataFrame(
            {"date": pdf["date"], "total": pdf["close"].astype(float).cumsum()}
        )

    totals = apply_per_series(
        make_daily_series(spark, series),
        compute_running_total,
        "date date, total double",
    )
    expected = [
        (ticker, len(closes), n * (n + 1) / 2)
        for ticker, closes in series.items()
        for n in closes
    ]
    assert [
        (row[0], *row[2:])
        for row in collect_rows(totals, "ticker", "date", "bars", "total")
    ] == expected


def test_apply_per_series_isolates_exceptions_and_schema_mismatches_per_ticker(spark):
    def fail_by_ticker(pdf):
        return {"good": {"value": 1}, "type": {"value": "one"}, "name": {"other": 1}}[
            pdf["ticker"][0]
        ]

    series = make_daily_series(
        spark, dict.fromkeys(["good", "type", "name", "raises"], [1])
    )
    results = apply_per_series(series, fail_by_ticker, "value int")
    assert collect_rows(
        results.selectExpr(
            "ticker", "failed", "value", "error_message IS NOT NULL AS explained"
        )
    ) == [
        ("good", False, 1, False),
        ("name", True, None, True),
        ("raises", True, None, True),
        ("type", True, None, True),
    ]
