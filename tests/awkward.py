"""A small dataset in which nearly every row is an edge case. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    INF,
    NAN,
    make_arrow_table,
    make_bar,
    make_batch,
    day,
    make_download,
    make_signal,
    make_corporate_action,
    make_quote,
    nth_sunday,
    make_weekly_bar,
)
from tickloom import tables

# Covers case and whitespace variants, the empty string, NFC and NFD forms of one letter, and ten 4-byte code points.
TICKERS = ["AAA", "aaa", " AAA", "", "Å", "Å", "\U0001d538" * 10]

HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = random.Random(7)
    rows_by_table = {
        tables.MARKET_DATA: _generate_bars(rng),
        tables.QUOTE_FEED: _generate_quotes(rng),
        tables.VENDOR_FILES: _generate_downloads(),
        tables.RECORD_BATCHES: _generate_batches(),
        tables.WATCHLIST: [
            {"ticker": ticker}
            for ticker in (*TICKERS[:5], "AAA", "NEW", "CSV", "SILENT", "ELEVENCHARS")
        ],
        tables.RSI_WEEKLY: _generate_weekly_bars(rng),
        tables.WEEKLY_UPDATES: _generate_updates(),
        tables.TRADING_SIGNALS: _generate_signals(rng),
        tables.MODEL_PREDICTIONS: _generate_predictions(rng),
        tables.JOB_RUNS: _generate_job_runs(rng),
        tables.TRAINING_RUNS: _generate_training_runs(rng),
        tables.MODEL_VERSIONS: _generate_model_versions(),
        tables.CORPORATE_ACTIONS: _generate_corporate_actions(random.Random(8)),
    }
    for spec, rows in rows_by_table.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(spec, rows), output_dir / f"{spec.name}.parquet"
        )


def _random_price(rng):
    return rng.randrange(500, 2500) / 100


def _random_timestamp(rng):
    return rng.choice([None, "2021-06-01", "2021-06-01", "2021-12-31T23:59:59"])


def _generate_bars(rng):
    days = [day("2020-12-20") + timedelta(days=offset) for offset in range(382)]
    rows = [
        make_bar(
            ticker,
            trade_date,
            _random_price(rng),
            open=_random_price(rng),
            high=_random_price(rng),
            volume=rng.choice([0, 7, 2**40]),
        )
        for ticker, count in zip(TICKERS, (382, 150, 40, 12, 5, 2, 1))
        for trade_date in rng.sample(days, count)
    ]
    rows += [
        make_bar("FLAT", trade_date, created_at="2021-01-01")
        for trade_date in days[::9]
    ]
    rows += [
        make_bar("ZERO", trade_date, close)
        for trade_date, close in zip(days[-30::5], (3, 0, 0, -2.5, 99999999.99, 4))
    ]
    return [
        *rows,
        make_bar("OLD", "1965-12-31"),
        make_bar("OLD", "1966-01-02", 11),
        make_bar("OLD", "1966-03-01", 9),
    ]


def _generate_quotes(rng):
    prices = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -1.005,
        1.005,
        2.675,
        99999999.994,
        99999999.995,
        1e19,
        *[12.5, 13.25] * 25,
    ]
    volumes = [None, NAN, -1.9, 1200.9, 2.0**63, 1e19, *[100.0] * 14]
    days = [
        None,
        "2019-12-31",
        "2020-01-01",
        "2021-07-04",
        *(day("2021-12-29") + timedelta(days=n) for n in range(10)),
    ]
    rows = [
        make_quote(
            rng.randrange(-(2**40), 2**60),
            rng.choice([*TICKERS, *["AAA"] * 5, None, "NEW", "ELEVENCHARS"]),
            rng.choice(days),
            rng.choice(prices),
            open=rng.choice(prices),
            high=rng.choice(prices),
            volume=rng.choice(volumes),
            fetched_at=rng.choice(
                [
                    "2021-11-30T23:59",
                    "2022-01-04T23:59:59",
                    "2022-01-05",
                    "2022-01-08T12:00",
                ]
            ),
        )
        for _ in range(600)
    ]
    return rows + rows[:40] + rows[:1] * 50


def _generate_downloads():
    bodies = [
        f"{HEADER}\n2022-01-03,1,2,0.5,1.005,1,10\n2022-01-03,1,2,0.5,1.5,1,11\n2022-01-04,null,-,,NaN,1,1e3\n",
        f"\n{HEADER}\r\n\r\n2022-01-04,1,2,3,4,5,6\r\n2022-02-30,1,2,3,4,5,6\r\n2022-1-5,1d,0x1,Infinity,1e999,5,6\r",
        "Volume,Close,Note,Low,High,Open,Date\n9.9,12.5,x,1,2,3,2022-01-05\n7,13.",
        "Date,Open,High,Low,Close\n2022-01-03,1,1,1,1",
        "date,open,high,low,close,volume\n2022-01-03,1,1,1,1,1",
        "<html>Please wait</html>",
        HEADER,
        " ",
        None,
    ]
    rows = [
        make_download(100 * body_index + ticker_index, ticker, body)
        for body_index, body in enumerate(bodies)
        for ticker_index, ticker in enumerate(["CSV", "AAA", None])
    ]
    return [
        *rows,
        rows[0],
        make_download(998, "SILENT", bodies[0], 404),
        make_download(999, "SILENT", bodies[0], None),
    ]


def _generate_batches():
    def to_json_array(*rows):
        return json.dumps(list(rows))

    valid_bar = make_bar("AAA", "2021-12-31T23:00:00.000-05:00", 1.005, volume=1200.9)
    payloads = [
        to_json_array(
            valid_bar,
            {**valid_bar, "close": 2},
            {**valid_bar, "close": None},
            make_bar("Å", "2022-01-03", volume=2**53 + 1),
        ),
        to_json_array(
            {**valid_bar, "date": "NaT"},
            {**valid_bar, "open": "n/a"},
            {"Ticker": "X", "extra": [1]},
            {},
        ),
        to_json_array(
            make_bar("ELEVENCHARS", "2022-01-03"),
            make_bar("NEW", "2022-01-03T00:00:00Z", volume=-0.9),
        ),
        to_json_array(valid_bar, valid_bar)[:-20],
        to_json_array(valid_bar, 3),
        to_json_array(valid_bar, None),
        to_json_array(valid_bar) + " junk",
        json.dumps(valid_bar),
        "[]",
        "",
        None,
    ]
    rows = [make_batch(batch_id, payload) for batch_id, payload in enumerate(payloads)]
    return rows + rows[:4]


def _generate_weekly_bars(rng):
    rsi_signal_pairs = [
        (20, "BUY"),
        (37, "BUY"),
        (37, "NEUTRAL"),
        (55.55, "NEUTRAL"),
        (77, "SELL"),
        (90, "SELL"),
    ] * 3
    rsi_signal_pairs += [
        (None, "BUY"),
        (None, None),
        (50, None),
        (50, "HOLD"),
        (10, "buy"),
    ]
    rows = [
        make_weekly_bar(
            ticker,
            nth_sunday(week),
            rng.choice([0, *[_random_price(rng)] * 9]),
            *rng.choice(rsi_signal_pairs),
            high=_random_price(rng),
            volume=rng.choice([0, 0, 5, 2**40]),
            created_at=_random_timestamp(rng),
            updated_at=_random_timestamp(rng),
        )
        for ticker, count in zip(TICKERS, (70, 50, 20, 8, 3, 2, 1))
        for week in rng.sample(range(-19, 51), count)
    ]
    rows += [make_weekly_bar("FLAT", nth_sunday(week), 0.1) for week in range(8)]
    rows += [
        make_weekly_bar("ZERO", nth_sunday(week), close)
        for week, close in enumerate((0.1, 0.2, -0.3, 5, 0, 0, 0, 0, 1))
    ]
    return [
        *rows,
        make_weekly_bar("AAA", nth_sunday(51), rsi=9, signal="BUY"),
        make_weekly_bar("aaa", nth_sunday(51), rsi=None, signal="SELL"),
    ]


def _generate_updates():
    overrides = [
        {"close": 1.005},
        {"rsi": NAN, "signal": None},
        {"rsi": INF},
        {"rsi": 999.995},
        {"rsi": 999.994},
        {"signal": "ELEVENCHARS"},
        {"week_end": None},
        {"volume": 1e19},
        {"low": None},
    ]
    rows = [
        {
            **make_weekly_bar(ticker, nth_sunday(48 + i % 5)),
            **override,
            "update_id": 100 * ticker_index + i,
        }
        for ticker_index, ticker in enumerate(["AAA", "NEW", None, "ELEVENCHARS"])
        for i, override in enumerate(overrides)
    ]
    return rows + rows[:3]


def _generate_signals(rng):
    return [
        make_signal(
            rng.choice([*TICKERS, *["AAA"] * 4, "ZERO", "UNKNOWN"]),
            nth_sunday(rng.randrange(44, 52)) + timedelta(days=rng.choice([0, 0, 3])),
            rng.choice(["BUY", "SELL", "NEUTRAL", "buy"]),
            confidence=rng.choice([None, 0.8]),
            price=_random_price(rng),
            created_at=_random_timestamp(rng),
        )
        for _ in range(150)
    ]


def _generate_predictions(rng):
    payloads = [
        '{"BUY": 0.12345, "NEUTRAL": 0.00005, "SELL": 0.87655, "rsi": 41, "volatility": 1e-3}',
        '{"buy": 0.5, "hold": 0.5, "RSI": 3}',
        '{"BUY": "0.9", "NEUTRAL": null, "SELL": 0.1, "rsi": true, "nested": {"BUY": 7}, "rsi_momentum": -2.5}',
        "{}",
        "[0.5]",
        '{"BUY": 0.5',
        '{"BUY": 0.5} junk',
    ]
    rows = [
        {
            "ticker": rng.choice([*TICKERS[:3], "AAA", "UNKNOWN"]),
            "prediction_date": f"{nth_sunday(rng.randrange(35, 53))}T{rng.choice(['00:00', '23:30'])}",
            "features": rng.choice(payloads),
            "probabilities": rng.choice(payloads),
            "prediction": rng.choice(
                ["NEUTRAL", "SELL", "HOLD"]
                if version == "2"
                else ["BUY", "NEUTRAL", "SELL"]
            ),
            "model_name": "RandomForest",
            "model_version": version,
            "created_at": _random_timestamp(rng),
        }
        for version in ["1.0", "2"] * 80
    ]
    return [*rows, {**rows[0], "model_name": "Unpaired", "ticker": "UNKNOWN"}]


def _generate_job_runs(rng):
    rows = [
        {
            "job_name": rng.choice(["daily", "daily", "Daily", "weekly"]),
            "run_date": f"2022-01-0{rng.randrange(1, 6)}T{rng.choice(['00:00', '20:00'])}",
            "status": rng.choice(["SUCCESS", "FAILED", "RUNNING", "success"]),
            "records_processed": rng.choice([None, 5, 2**31 - 1]),
            "execution_time_seconds": rng.choice([None, 0, 61]),
        }
        for _ in range(50)
    ]
    return [*rows, {"job_name": "stuck", "run_date": "2022-01-01", "status": "RUNNING"}]


def _generate_training_runs(rng):
    def maybe_null(value):
        return value if rng.random() < 0.85 else None

    def random_entries(keys, values):
        entries = [
            maybe_null((rng.choice(keys), rng.choice(values)))
            for _ in range(rng.randrange(6))
        ]
        return maybe_null(entries)

    rows = [
        {
            "run_id": f"{rng.choice('aBé')}{i}",
            "experiment": rng.choice(["hot", "hot", "Hot", "lost", "unregistered"]),
            "start_time": rng.choice(
                ["2021-01-01", "2021-01-01T00:00:00.000001", "2021-06-01"]
            ),
            "status": rng.choice([*["FINISHED"] * 5, "FAILED", "finished"]),
            "model_path": maybe_null(f"models/{i}"),
            "params": random_entries(
                ["n_estimators", "max_depth", None], ["10", "200", None]
            ),
            "metrics": random_entries(
                ["test_accuracy", "test_accuracy", "loss", None],
                [0.5, 0.9, 0.9, NAN, INF, None],
            ),
        }
        for i in range(80)
    ]
    run_without_model = {
        **rows[0],
        "run_id": "unsaved",
        "experiment": "nothing",
        "model_path": None,
    }
    registered_run = {
        **rows[0],
        "run_id": "twice",
        "status": "FINISHED",
        "metrics": [("test_accuracy", 1.0)],
    }
    return [*rows, run_without_model, registered_run]


def _generate_corporate_actions(rng):
    days = [
        None,
        "2018-01-01",
        "2021-03-06",
        "2021-03-07",
        "2021-03-08",
        "2021-09-15",
        "2022-01-06",
        "2022-01-07",
    ]
    ratios = [
        None,
        NAN,
        INF,
        0.0,
        -2.0,
        0.0009,
        0.001,
        1000.0,
        1000.5,
        1.0,
        2.0,
        2.0,
        0.5,
        1.5,
    ]
    rows = [
        make_corporate_action(
            n, rng.choice([*TICKERS, None, "NEW"]), rng.choice(days), rng.choice(ratios)
        )
        for n in range(90)
    ]
    return rows + rows[:20]


def _generate_model_versions():
    rows = [
        ("hot", 2, "Production", "twice", "models/a"),
        ("hot", 9, "Production", "twice", "models/b"),
        ("hot", 10, None, None, "models/c"),
        ("Hot", 1, "Production", "gone", "models/d"),
        ("Hot", 2, "Production", None, None),
        ("Hot", 3, "production", None, "models/e"),
        ("lost", 4, "Staging", None, None),
        ("no runs", 1, "Archived", None, None),
    ]
    return [dict(zip(tables.MODEL_VERSIONS.columns, row)) for row in rows]
