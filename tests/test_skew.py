"""Skew-aware operators return the same rows as the standard operators and distribute hot keys across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from tests.builders import make_bar, day, make_signal, make_df, collect_rows
from tests.compare import assert_matches_sql, assert_same_rows
from tickloom.operators.filters import filter_skewed_by_tickers
from tickloom.operators.joins import SALT_COUNT, asof_join, find_hot_keys, lookup_join
from tickloom.operators.ordering import (
    SLICE,
    with_row_number_per_key,
    with_hot_key_slices,
    with_order_slices,
)
from tickloom.plans.reports_sql import QUOTE_REVISIONS
from tickloom.reports.quality import quote_revisions
from tickloom.session import create_local_df
from tickloom.sources.datasets import read_table
from tickloom.tables import MARKET_DATA, QUOTE_FEED, TRADING_SIGNALS

ROWS = 12_000


@pytest.fixture
def log(spark):
    """Return a skewed DataFrame where a third of the rows have the ticker HOT and some have a null ticker."""
    ticker = when(col("id") % 3 == 0, "HOT").when(
        col("id") % 50 != 1, concat(lit("T"), col("id") % 500)
    )
    return spark.range(ROWS, numPartitions=24).withColumn("ticker", ticker)


@pytest.fixture
def lookup(spark):
    return create_local_df(
        spark,
        [("HOT", -1), *((f"T{n}", n) for n in range(0, 600, 2))],
        "ticker string, value int",
    )


@pytest.fixture
def shuffled_joins(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(log, lookup, shuffled_joins, how):
    assert_same_rows(
        lookup_join(log, lookup, ["ticker"], how, min_hot_rows=100),
        log.join(lookup, "ticker", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(log, lookup, shuffled_joins):
    def get_max_partition_size(df):
        return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]

    assert get_max_partition_size(log.join(lookup, "ticker", "left")) > ROWS / 3
    assert (
        get_max_partition_size(
            lookup_join(log, lookup, ["ticker"], "left", min_hot_rows=100)
        )
        < ROWS / 5
    )


def test_number_of_salted_hot_keys_is_not_capped(spark, set_conf):
    df = (
        spark.range(1500 * 40)
        .select((col("id") % 1500).alias("key"))
        .union(spark.range(2000, 3000))
    )
    set_conf("spark.sql.shuffle.partitions", "20000")
    hot_keys_df = find_hot_keys(df, ["key"], min_hot_rows=10)
    set_conf("spark.sql.shuffle.partitions", "8")
    assert collect_rows(hot_keys_df.groupBy(SALT_COUNT).count()) == [(4, 1500)]


def test_only_hot_keys_are_sliced_and_all_revisions_are_counted(spark):
    feed_df = spark.range(90_000).selectExpr(
        "id AS quote_id",
        "if(id % 3 = 0, 'HOT', string(id % 500)) AS ticker",
        "DATE '2022-01-03' AS date",
        "double(id DIV 30) AS close",
        "TIMESTAMP_NTZ '2022-01-04' AS fetched_at",
    )
    slice_counts_df = (
        with_hot_key_slices(feed_df, ["ticker"], col("quote_id"))
        .groupBy("ticker", SLICE)
        .count()
    )
    assert set(collect_rows(slice_counts_df.filter(col(SLICE) != 0), "ticker")) == {
        ("HOT",)
    }
    assert slice_counts_df.agg(F.max("count")).first()[0] <= 15_000
    assert collect_rows(
        quote_revisions(feed_df).filter("ticker = 'HOT'"), "deliveries", "revisions"
    ) == [(30_000, 2_999)]


def test_quote_revisions_partition_count_scales_with_feed_size(spark, monkeypatch):
    monkeypatch.setattr(
        "tickloom.reports.quality._DELIVERIES_PER_TASK", 200, raising=False
    )
    feed_df = spark.range(4_000).selectExpr(
        "id AS quote_id",
        "string(id % 2000) AS ticker",
        "DATE '2022-01-03' AS date",
        "double(id) AS close",
        "TIMESTAMP_NTZ '2022-01-04' AS fetched_at",
    )
    revisions_df = quote_revisions(feed_df.union(feed_df))
    assert collect_rows(revisions_df, "deliveries", "revisions") == [(2, 1)] * 2_000
    assert revisions_df.rdd.getNumPartitions() >= 40


def test_ticker_table_is_broadcast_only_below_size_threshold(
    log, lookup, shuffled_joins, capsys
):
    duplicated_df = lookup.union(lookup)
    for threshold, expect_broadcast in [(100_000, True), (10_000, False)]:
        filtered_df = filter_skewed_by_tickers(log, duplicated_df, max_bytes=threshold)
        filtered_df.explain()
        assert ("BroadcastExchange" in capsys.readouterr().out) == expect_broadcast
        assert_same_rows(filtered_df, log.join(lookup, "ticker", "left_semi"))


def test_slices_are_balanced_with_skewed_sort_key(log):
    sliced_df = with_order_slices(log, F.pow(1.01, col("id")), slices=16)
    sizes = [count for _, count in sliced_df.groupBy(SLICE).count().collect()]
    assert max(sizes) <= 1.5 * ROWS / 16


def test_sliced_row_number_matches_window_row_number(spark, log):
    df = log.dropna().withColumn("bunched", col("id") % 7)
    offsets_df = create_local_df(
        spark, [("HOT", 100), ("ABSENT", 5)], "ticker string, number bigint"
    )
    sliced_df = with_order_slices(df, col("bunched"), slices=16)
    numbered_df = with_row_number_per_key(
        sliced_df, ["ticker"], ["bunched", "id"], "number", after=offsets_df
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("ticker").orderBy("bunched", "id"))
        .cast("bigint")
    )
    expected_df = df.withColumn(
        "number", row_number + when(col("ticker") == "HOT", 100).otherwise(0)
    )
    assert_same_rows(numbered_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("slices", [1, 3, 500])
def test_quote_revisions_are_independent_of_slice_boundaries(
    spark, awkward_data, slices
):
    revisions_df = quote_revisions(read_table(spark, awkward_data, QUOTE_FEED), slices)
    assert_matches_sql(revisions_df, QUOTE_REVISIONS, awkward_data)


@pytest.mark.parametrize("max_age", [None, 0, 3])
def test_asof_join_matches_brute_force_search(spark, max_age):
    rng = random.Random(5)
    dates = [day("2021-01-01") + timedelta(days=offset) for offset in range(40)]
    bars = [make_bar(ticker, date) for ticker in "AB" for date in rng.sample(dates, 8)]
    signals = [
        make_signal(rng.choice("AAABC"), rng.choice(dates), id=signal_id)
        for signal_id in range(200)
    ]

    def find_latest_bar_date(signal):
        min_date = (
            dates[0]
            if max_age is None
            else signal["signal_date"] - timedelta(days=max_age)
        )
        bar_dates = [row["date"] for row in bars if row["ticker"] == signal["ticker"]]
        return max(
            (date for date in bar_dates if min_date <= date <= signal["signal_date"]),
            default=None,
        )

    bars_df = make_df(spark, MARKET_DATA, bars).select("ticker", "date")
    joined_df = asof_join(
        make_df(spark, TRADING_SIGNALS, signals),
        bars_df,
        "signal_date",
        "date",
        max_age,
    )
    assert collect_rows(joined_df, "id", "date") == [
        (signal["id"], find_latest_bar_date(signal)) for signal in signals
    ]
