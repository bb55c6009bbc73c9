import json
import time
from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pytest

from tests.builders import (
    NAN,
    NO_RETRY_DELAY,
    make_bar,
    make_batch,
    day,
    make_download,
    make_df,
    reference_rsi,
    make_quote,
    collect_rows,
    nth_sunday,
    collect_values,
)
from tests.compare import assert_same_rows
from tickloom.errors import NoDataError
from tickloom.jobs import runlog
from tickloom.jobs.corrections import apply_corrections, keeping_rsi_complete
from tickloom.jobs.ingest import ingest_quotes, load_record_batches, merge_quotes
from tickloom.jobs.runlog import run_logged
from tickloom.jobs.schedule import run_schedule
from tickloom.reports.operations import job_health
from tickloom.sources.datasets import read_table
from tickloom.sources.quotes import feed_to_quotes
from tickloom.store import LoadResult
from tickloom.tables import (
    JOB_RUNS,
    MARKET_DATA,
    QUARANTINE,
    QUOTE_FEED,
    RECORD_BATCHES,
    RSI_CURRENT,
    RSI_WEEKLY,
    TRADING_SIGNALS,
    VENDOR_FILES,
)

RUN_DATE = day("2022-01-06")


def collect_quarantined(store, key="ticker"):
    entries = store[QUARANTINE].read().collect()
    return sorted(
        (entry.origin, entry.reason, json.loads(entry.record).get(key))
        for entry in entries
    )


def collect_job_statuses(store):
    return [
        row[1:]
        for row in collect_rows(
            store[JOB_RUNS].read(), "id", "status", "records_processed"
        )
    ]


def test_ingest_stores_latest_valid_quote_and_quarantines_rejects(spark, store):
    quotes = [
        make_quote(1, "A", "2022-01-05", 1.0),
        make_quote(2, "A", "2022-01-05", 1.005, volume=7.9),
        make_quote(3, "A", "2022-01-05", NAN),
        make_quote(4, "A", "2022-01-06"),
        make_quote(5, "B", "2021-12-29"),
        make_quote(6, "UNWATCHED", "2022-01-05"),
    ]
    feed = make_df(spark, QUOTE_FEED, quotes)
    assert ingest_quotes(store, feed, ["A", "B"], RUN_DATE) == LoadResult(
        accepted=2, rejected=1
    )
    initial_rows = collect_rows(
        store[MARKET_DATA].read(), "ticker", "date", "close", "volume", "id"
    )
    assert [row[:4] for row in initial_rows] == [("A", day("2022-01-05"), 1.01, 7)]
    assert collect_quarantined(store) == [
        ("market_data", "price", "A"),
        ("watchlist", "no_data", "B"),
    ]
    assert collect_quarantined(store, "close")[0][2] == "NaN"

    ingest_quotes(store, feed, ["A", "B"], RUN_DATE)
    assert (
        collect_rows(
            store[MARKET_DATA].read(), "ticker", "date", "close", "volume", "id"
        )
        == initial_rows
    )
    assert collect_job_statuses(store) == [("SUCCESS", 2), ("SUCCESS", 2)]


def test_ingest_with_no_quotes_in_range_fails_without_retrying_or_writing_bars(
    spark, store
):
    with pytest.raises(NoDataError):
        ingest_quotes(
            store,
            make_df(spark, QUOTE_FEED, [make_quote(1, "A", "2021-01-04")]),
            None,
            RUN_DATE,
        )
    assert collect_job_statuses(store) == [("FAILED", None)]
    assert not store[MARKET_DATA].exists()


def test_fallback_source_fills_missing_tickers_but_not_missing_days(spark, store):
    body = "Date,Open,High,Low,Close,Volume\n2022-01-03,1,1,1,1,1\n2022-01-04,2,2,2,2,2"
    feed = make_df(
        spark,
        QUOTE_FEED,
        [
            make_quote(1, "A", "2022-01-03"),
            make_quote(2, "BAD", "2022-01-03", volume=None),
        ],
    )
    downloads = [
        make_download(1, "A", body),
        make_download(2, "B", body),
        make_download(3, "BAD", body),
        make_download(4, "C", body, 429),
    ]
    ingest_quotes(
        store,
        feed,
        ["A", "B", "BAD", "C"],
        RUN_DATE,
        downloads=make_df(spark, VENDOR_FILES, downloads),
    )
    bars = store[MARKET_DATA].read(provenance=True)
    assert collect_rows(bars, "ticker", "close", "source") == [
        ("A", 10, "feed"),
        ("B", 1, "csv"),
        ("B", 2, "csv"),
    ]
    assert collect_quarantined(store) == [
        ("market_data", "volume", "BAD"),
        ("vendor_files", "http_status", "C"),
        ("watchlist", "no_data", "C"),
    ]


def test_ingest_write_failure_preserves_existing_bars_and_is_retried(
    spark, store, crash
):
    store[MARKET_DATA].overwrite(
        make_df(
            spark,
            MARKET_DATA,
            [make_bar("A", "2022-01-03"), make_bar("A", "2022-01-04")],
        )
    )
    feed = make_df(
        spark,
        QUOTE_FEED,
        [make_quote(1, "A", "2022-01-04", 11), make_quote(2, "A", "2022-01-05", 12)],
    )
    crash(MARKET_DATA, times=2)
    with pytest.raises(ConnectionError):
        ingest_quotes(store, feed, None, RUN_DATE, retries=0)
    assert collect_values(store[MARKET_DATA].read(), "close", "date") == [10, 10]

    ingest_quotes(store, feed, None, RUN_DATE, pause=NO_RETRY_DELAY)
    assert collect_values(store[MARKET_DATA].read(), "close", "date") == [10, 11, 12]
    assert collect_job_statuses(store) == [
        ("FAILED", None),
        ("FAILED", None),
        ("SUCCESS", 2),
    ]


def test_retries_wait_five_minutes_and_raise_when_exhausted(store, monkeypatch):
    delays = []
    monkeypatch.setattr(
        runlog, "time", SimpleNamespace(sleep=delays.append, monotonic=time.monotonic)
    )
    with pytest.raises(ZeroDivisionError):
        run_logged(store, "job", RUN_DATE, lambda: 1 // 0, records=int, retries=3)
    assert collect_job_statuses(store) == [("FAILED", None)] * 4 and delays == [300] * 3


def test_record_count_above_int32_max_round_trips(store):
    for count in (2**31, 5):
        assert (
            run_logged(store, "job", RUN_DATE, partial(int, count), records=int)
            == count
        )
    assert collect_rows(
        job_health(store[JOB_RUNS].read(provenance=True)), "records"
    ) == [(2**31 + 5,)]


def test_schedule_reads_only_already_fetched_quotes_and_continues_after_failure(
    spark, store, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    make_df(
        spark,
        QUOTE_FEED,
        [make_quote(1, "A", "2022-01-04", fetched_at="2022-01-07T23:59")],
    ).write.parquet(landing_dir)
    results = run_schedule(
        store, landing_dir, None, day("2022-01-06"), day("2022-01-09")
    )
    assert [run_date.day for run_date in results] == [6, 7, 9]
    thursday, friday, weekly = results.values()
    assert isinstance(
        thursday, NoDataError
    ) and friday == weekly.weeks == weekly.signals == LoadResult(1, 0)


def test_merge_is_idempotent(spark, store, awkward_data):
    feed = read_table(spark, awkward_data, QUOTE_FEED)
    result = merge_quotes(store, feed_to_quotes(feed), now=datetime(2022, 1, 11))
    initial_bars = store[MARKET_DATA].read()
    assert (
        result.total == feed.count()
        and result.rejected == store[QUARANTINE].read().count()
    )
    merge_quotes(store, feed_to_quotes(feed.repartition(5)), now=datetime(2022, 1, 11))
    assert_same_rows(store[MARKET_DATA].read(), initial_bars)


def test_load_fails_when_json_batches_have_no_records(spark, store):
    # The second batch is a synthetic truncated payload.
    batches = make_df(
        spark, RECORD_BATCHES, [make_batch(1, "[]"), make_batch(2, '[{"ticker": "A"')]
    )
    with pytest.raises(NoDataError):
        load_record_batches(store, batches)
    assert collect_quarantined(store, "batch_id") == [
        ("record_batches", "unreadable_payload", 2)
    ]


def test_corrections_refresh_from_first_changed_week_after_crash(spark, store, crash):
    closes = [10, 12, 11, 14, 13]
    bars = [
        make_bar(ticker, nth_sunday(week), close)
        for ticker in "AB"
        for week, close in enumerate(closes)
    ]
    store[MARKET_DATA].overwrite(make_df(spark, MARKET_DATA, bars))
    quotes = [
        make_quote(1, "A", nth_sunday(0), 10),
        make_quote(2, "A", nth_sunday(2), 9),
        make_quote(3, "B", nth_sunday(1), 12, volume=5),
    ]
    crash(MARKET_DATA)
    with pytest.raises(ConnectionError):
        apply_corrections(store, feed_to_quotes(make_df(spark, QUOTE_FEED, quotes)))
    apply_corrections(store, feed_to_quotes(make_df(spark, QUOTE_FEED, quotes)))

    refreshed = store[RSI_CURRENT].read()
    assert collect_rows(refreshed, "ticker", "week_start") == [
        ("A", nth_sunday(2)),
        ("A", nth_sunday(3)),
        ("A", nth_sunday(4)),
    ]
    assert collect_values(refreshed, "rsi", "week_start") == pytest.approx(
        reference_rsi([10, 12, 9, 14, 13])[2:]
    )


def test_current_rsi_is_rebuilt_only_after_another_job_writes_bars(
    spark, store, tmp_path
):
    def make_quotes_df(week, close):
        return feed_to_quotes(
            make_df(spark, QUOTE_FEED, [make_quote(week, "A", nth_sunday(week), close)])
        )

    def correct_close(week, close):
        with keeping_rsi_complete(store):
            apply_corrections(store, make_quotes_df(week, close))

    correct_close(0, 10)
    merge_quotes(store, make_quotes_df(1, 15))
    correct_close(2, 11)
    correct_close(3, 12)
    assert collect_values(
        store[RSI_CURRENT].read(), "rsi", "week_start"
    ) == pytest.approx(reference_rsi([10, 15, 11, 12]))
    assert len(list(tmp_path.glob("store/rsi_current/*-overwrite-*"))) == 1
