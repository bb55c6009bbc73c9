import json
import threading
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pandas_udf,
    raise_error,
    when,
)

from tests.builders import (
    make_bar,
    day,
    make_signal,
    make_df,
    collect_rows,
    nth_sunday,
    make_weekly_bar,
)
from tickloom.errors import ConcurrentWriteError
from tickloom.functions.dates import DateRange
from tickloom.jobs.setup import create_store
from tickloom.session import run_concurrently
from tickloom.store import Store
from tickloom.store.folders import UNPARTITIONED, WriteMode, OutputFolder
from tickloom.store.table import MAX_WRITE_ATTEMPTS
from tickloom.tables import (
    BAR_COLUMNS,
    MARKET_DATA,
    QUARANTINE,
    RSI_WEEKLY,
    TRADING_SIGNALS,
    WEEKLY_COLUMNS,
)

EARLIER = datetime(2022, 1, 1)
LATER = datetime(2022, 2, 2)
DAYS = ["2020-06-30", "2021-11-30", "2021-12-01", "2021-12-31", "2022-01-03"]


@pytest.fixture
def daily(spark, store):
    table = store[MARKET_DATA]
    table.overwrite(
        make_df(
            spark,
            MARKET_DATA,
            [make_bar("A", date, created_at=EARLIER) for date in DAYS],
        )
    )
    return table


def make_bars_df(spark, *bars):
    return make_df(spark, MARKET_DATA, list(bars)).select(*BAR_COLUMNS)


def make_signals_df(spark, *tickers):
    return make_df(
        spark,
        TRADING_SIGNALS,
        [make_signal(ticker, nth_sunday(0)) for ticker in tickers],
    ).drop("id", "created_at")


def get_scanned_partitions(df):
    return sorted(
        {Path(path).parent.name.removeprefix("period=") for path in df.inputFiles()}
    )


def test_daily_upsert_preserves_id_and_resets_created_at(spark, daily):
    daily.upsert(
        make_bars_df(
            spark, make_bar("A", "2021-12-31", 11), make_bar("B", "2021-12-31", 12)
        ),
        now=LATER,
    )
    december_rows = collect_rows(
        daily.read().where("month(date) = 12"), "id", "ticker", "close", "created_at"
    )
    assert december_rows[:2] == [(3, "A", 10, EARLIER), (4, "A", 11, LATER)]
    assert december_rows[2][0] > 5 and december_rows[2][1:] == ("B", 12, LATER)


def test_weekly_upsert_preserves_created_at_and_overwrites_with_nulls(spark, store):
    table = store[RSI_WEEKLY]
    table.overwrite(
        make_df(
            spark,
            RSI_WEEKLY,
            [
                make_weekly_bar("A", nth_sunday(0), created_at=EARLIER),
                make_weekly_bar("B", nth_sunday(0)),
            ],
        )
    )
    updates_df = make_df(
        spark,
        RSI_WEEKLY,
        [make_weekly_bar(ticker, nth_sunday(0), rsi=None) for ticker in "ABC"],
    )
    table.upsert(updates_df.select(*WEEKLY_COLUMNS), now=LATER)
    assert collect_rows(table.read(), "ticker", "rsi", "created_at", "updated_at") == [
        ("A", None, EARLIER, LATER),
        ("B", None, None, LATER),
        ("C", None, LATER, LATER),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, daily):
    files_before = set(daily.read().inputFiles())
    daily.upsert(make_bars_df(spark, make_bar("B", "2021-12-15")))
    replaced_files = files_before - set(daily.read().inputFiles())
    assert {Path(path).parent.name for path in replaced_files} == {"period=2021-12-01"}
    assert [Path(path).name for path in daily.folder.superseded()] == [
        "period=2021-12-01"
    ]
    merged_rows = collect_rows(daily.read())
    daily.compact()
    assert len(merged_rows) == 6 and collect_rows(daily.read()) == merged_rows


def test_date_range_read_prunes_partitions(daily):
    df = daily.read(DateRange(day("2021-12-02"), day("2022-01-02")))
    assert get_scanned_partitions(df) == ["2021-12-01", "2022-01-01"]
    assert collect_rows(df, "date") == [(day("2021-12-31"),)]
    assert get_scanned_partitions(daily.read_newest_period()) == ["2022-01-01"]
    assert daily.read(DateRange(last=day("2019-01-01"))).isEmpty()


def test_table_partitioned_by_year_can_be_overwritten_twice(spark, daily, tmp_path):
    yearly_table = Store(spark, str(tmp_path / "other"))[
        replace(MARKET_DATA, grain="year")
    ]
    yearly_table.overwrite(daily.read())
    yearly_table.overwrite(daily.read())
    assert collect_rows(yearly_table.read()) == collect_rows(daily.read())
    assert get_scanned_partitions(
        yearly_table.read(DateRange(day("2021-07-01"), day("2021-12-31")))
    ) == ["2021-01-01"]


def test_read_snapshot_is_isolated_from_later_writes(spark, daily):
    snapshot_df = daily.read()
    daily.overwrite(make_bars_df(spark, make_bar("B", "2022-01-03")))
    assert (snapshot_df.count(), daily.read().count()) == (5, 1)


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, store):
    table = store[TRADING_SIGNALS]
    table.append(make_signals_df(spark, "A"))
    df = make_signals_df(spark, *"BCDE").repartition(4, "ticker")
    failing_expr = when(col("ticker") == "D", raise_error("lost")).otherwise(
        col("signal")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(df.withColumn("signal", failing_expr))
    assert collect_rows(table.read(), "ticker") == [("A",)]
    assert table.folder.superseded() == []
    assert table.overwrite(df) == table.read().count() == 4
    assert [Path(path).name.split("-")[1] for path in table.folder.superseded()] == [
        "append",
        "overwrite",
    ]


def test_task_retries_write_each_row_exactly_once_with_unique_id(
    spark, store, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "10")

    @pandas_udf("string")
    def flaky_ticker_udf(ids: pd.Series) -> pd.Series:
        if TaskContext.get().attemptNumber() == 0 and (ids % 250 == 200).any():
            raise ConnectionError("executor lost")
        return ids.astype(str)

    df = spark.range(1000, numPartitions=4).select(
        flaky_ticker_udf("id").alias("ticker")
    )
    constants = {
        "signal_date": nth_sunday(0),
        "signal": "BUY",
        "rsi": 1.0,
        "price": 1.0,
    }
    table = store[TRADING_SIGNALS]
    assert (
        table.append(
            df.withColumns({name: lit(value) for name, value in constants.items()})
        )
        == 1000
    )
    assert (
        table.read()
        .agg(count("*"), count_distinct("id"), count_distinct("ticker"))
        .first()
        == (1000,) * 3
    )


def test_ids_stay_unique_across_appends_and_empty_writes(spark, store):
    table = store[TRADING_SIGNALS]
    table.overwrite(
        make_df(
            spark,
            TRADING_SIGNALS,
            [
                make_signal("A", nth_sunday(0), id=2**40),
                make_signal("B", nth_sunday(0), id=-1),
            ],
        )
    )
    assert [
        table.append(make_signals_df(spark, *tickers)) for tickers in ("CD", "", "EF")
    ] == [2, 0, 2]
    ids = [row_id for _, row_id in collect_rows(table.read(), "ticker", "id")]
    assert len(set(ids)) == 6 and min(ids[2:]) > 2**40
    assert table.last_id() == max(ids)


def test_tagged_append_is_idempotent_even_after_compaction(spark, store):
    table = store[TRADING_SIGNALS]
    assert [
        table.append(make_signals_df(spark, "A"), tag=tag)
        for tag in ("batch-1", "batch-1", "batch-11")
    ] == [1, 0, 1]
    rows_before = collect_rows(table.read())
    table.compact()
    assert table.append(make_signals_df(spark, "A"), tag="batch-1") == 0
    assert collect_rows(table.read()) == rows_before
    assert (len(table.read().inputFiles()), len(table.folder.superseded())) == (1, 2)


def test_conflicting_write_is_rejected(spark, daily):
    def save_with_concurrent_upsert(path):
        daily.upsert(make_bars_df(spark, make_bar("B", "2022-01-03")))

    with pytest.raises(ConcurrentWriteError):
        daily.folder.write(
            daily.folder.latest(), WriteMode.OVERWRITE, save_with_concurrent_upsert
        )
    assert daily.read().count() == 6


def test_conflicting_append_is_retried_with_new_ids(spark, store):
    table = store[TRADING_SIGNALS]
    concurrent_writer = store[TRADING_SIGNALS]
    original_write = table.folder.write

    def write_after_concurrent_append(*args):
        concurrent_writer.append(make_signals_df(spark, "B"), tag="rival")
        original_write(*args)

    table.folder.write = write_after_concurrent_append
    table.append(make_signals_df(spark, "A"))
    assert collect_rows(table.read(), "id", "ticker") == [(1, "B"), (2, "A")]


def test_concurrent_appends_all_commit_with_distinct_ids(spark, store):
    run_concurrently(
        spark,
        lambda ticker: store[TRADING_SIGNALS].append(make_signals_df(spark, ticker)),
        "ABCDEF",
    )
    assert collect_rows(store[TRADING_SIGNALS].read(), "id") == [
        (row_id,) for row_id in range(1, 7)
    ]


def test_only_one_concurrent_writer_commits_each_version(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    barrier = threading.Barrier(6)

    def try_commit(base_snapshot):
        with suppress(ConcurrentWriteError):
            folder.write(base_snapshot, WriteMode.APPEND, lambda _path: barrier.wait())
            return True

    for version in range(1, 11):
        assert (
            run_concurrently(spark, try_commit, [folder.latest()] * 6).count(True) == 1
        )
        assert (
            folder.latest().number
            == len(folder.latest().parts[UNPARTITIONED])
            == version
        )


def test_conflicting_write_fails_after_max_attempts(spark, store):
    table = store[TRADING_SIGNALS]
    table.folder.write = Mock(side_effect=ConcurrentWriteError)
    with pytest.raises(ConcurrentWriteError):
        table.append(make_signals_df(spark, "A"))
    assert table.folder.write.call_count == MAX_WRITE_ATTEMPTS


def test_multi_partition_write_uses_bounded_id_range(spark, store):
    store[TRADING_SIGNALS].append(make_signals_df(spark, *"ABCDEFGH").repartition(8))
    assert (
        len(set(collect_rows(store[TRADING_SIGNALS].read(), "id"))) == 8
        and store[TRADING_SIGNALS].last_id() < 8 * 2**24
    )


def test_read_after_many_writes_avoids_directory_listing(daily, monkeypatch):
    for _ in range(40):
        latest = daily.folder.latest()
        daily.folder.write(
            latest, WriteMode.REPLACE, lambda _path: 5, layout=latest.layout
        )
    monkeypatch.setattr(OutputFolder, "_names", Mock(side_effect=AssertionError))
    assert (daily.version(), daily.read().count()) == (41, 5)


def test_stored_files_are_sorted_by_key(spark, store):
    store[MARKET_DATA].overwrite(
        make_bars_df(
            spark,
            *(make_bar(ticker, nth_sunday(n)) for n in (2, 0, 3, 1) for ticker in "CAB")
        )
    )
    (path,) = store[MARKET_DATA].read().inputFiles()
    keys = [(row.ticker, row.date) for row in spark.read.parquet(path).collect()]
    assert keys == sorted(keys)


def test_views_reflect_writes_from_other_store_instances_and_sessions(
    spark, store, tmp_path
):
    create_store(store)
    other_session = spark.newSession()
    Store(spark, store.root)[TRADING_SIGNALS].append(make_signals_df(spark, "A"))
    Store(other_session, store.root)[TRADING_SIGNALS].append(
        make_signals_df(other_session, "B")
    )
    Store(spark, str(tmp_path / "elsewhere"))[TRADING_SIGNALS].append(
        make_signals_df(spark, "C")
    )
    assert collect_rows(spark.sql("SELECT ticker FROM latest_signals")) == [
        ("A",),
        ("B",),
    ]

    weekly_bars = [
        make_weekly_bar(ticker, nth_sunday(week)) for week in (0, 30) for ticker in "BA"
    ]
    Store(other_session, store.root)[RSI_WEEKLY].append(
        make_df(other_session, RSI_WEEKLY, weekly_bars)
    )
    view_rows = [
        (row.ticker, row.week_start)
        for row in spark.table("weekly_performance").collect()
    ]
    assert view_rows == [
        ("A", nth_sunday(30)),
        ("A", nth_sunday(0)),
        ("B", nth_sunday(30)),
        ("B", nth_sunday(0)),
    ]


def test_setup_imports_invalid_rows_and_records_them_in_quarantine(spark, store):
    bars = [
        make_bar("A", "2022-01-03"),
        make_bar("A", "2022-01-03"),
        make_bar("ELEVENCHARS", "2022-01-03"),
        make_bar("B", None),
    ]
    existing_df = make_df(spark, MARKET_DATA, bars)
    assert len(create_store(store, {MARKET_DATA: existing_df})) == 5
    assert collect_rows(spark.table("market_data")) == collect_rows(existing_df)
    quarantine_rows = collect_rows(store[QUARANTINE].read(), "reason", "record")
    assert [
        (reason, json.loads(record)["ticker"]) for reason, record in quarantine_rows
    ] == [
        ("date", "B"),
        ("repeated_key", "A"),
        ("ticker", "ELEVENCHARS"),
    ]


def test_views_reflect_later_writes_and_setup_is_idempotent(spark, store):
    existing_tables = {
        TRADING_SIGNALS: make_df(
            spark, TRADING_SIGNALS, [make_signal("A", nth_sunday(0))]
        )
    }
    create_store(store, existing_tables)
    store[TRADING_SIGNALS].append(make_signals_df(spark, "B"))
    assert collect_rows(spark.sql("SELECT ticker FROM latest_signals")) == [
        ("A",),
        ("B",),
    ]
    assert create_store(store, existing_tables) == []
    assert spark.table("trading_signals").count() == 2
    assert spark.table("weekly_performance").isEmpty()
