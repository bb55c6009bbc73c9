"""Tests for readers and writers. All files and payloads, including the corrupt ones, are synthetic."""

import json
import os
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit

from tests.builders import (
    INF,
    make_arrow_table,
    make_bar,
    make_batch,
    day,
    make_download,
    make_df,
    make_quote,
    collect_rows,
)
from tickloom.errors import NoDataError
from tickloom.functions.dates import DateRange
from tickloom.functions.payloads import parse_json_number_map, max_map_value
from tickloom.sources.json_records import (
    export_bars,
    parse_batches,
    read_exported_bars,
    read_json_folder,
    find_unreadable_batches,
)
from tickloom.sources.quote_files import read_landed_quotes, scan_quotes
from tickloom.sources.vendor_csv import (
    parse_downloads,
    read_csv_folder,
    find_rejected_downloads,
)
from tickloom.tables import (
    MARKET_DATA,
    QUOTE_FEED,
    RECORD_BATCHES,
    RSI_WEEKLY,
    VENDOR_FILES,
)

HEADER = "Date,Open,High,Low,Close,Volume"


def test_csv_columns_are_matched_by_name_and_missing_fields_are_null(spark):
    body = "\r\nVolume,Close,Note,Low,High,Open,Date\r\n5,4,x,3,2,1,2022-01-03\r\n\r\n6,null,,-,1.\r"
    assert collect_rows(
        parse_downloads(
            make_df(spark, VENDOR_FILES, [make_download(7, None, body)] * 2)
        )
    ) == [
        (7, 1, None, day("2022-01-03"), 1, 2, 3, 4, 5),
        (7, 2, None, None, None, 1, None, None, 6),
    ]


def test_rejected_downloads_are_reported_once_with_reason(spark):
    body = f"{HEADER}\n2022-01-03,1,1,1,1,1"
    downloads = [
        make_download(1, "A", body, http_status=404),
        make_download(2, "A", body, http_status=None),
        make_download(3, "A", None),
        make_download(4, "A", " \n"),
        make_download(5, "A", "<html></html>"),
        make_download(6, "A", body.replace("Volume", "volume")),
        make_download(7, "A", HEADER),
    ]
    downloads_df = make_df(spark, VENDOR_FILES, downloads * 2)
    reasons = [
        "http_status",
        "http_status",
        "empty",
        "empty",
        "missing_columns",
        "missing_columns",
    ]
    assert collect_rows(
        find_rejected_downloads(downloads_df), "file_id", "reject_reason"
    ) == list(enumerate(reasons, start=1))
    assert parse_downloads(downloads_df).isEmpty()


def test_csv_reader_derives_ticker_from_filename_and_orders_by_mtime(spark, tmp_path):
    for name, close, mtime in [
        ("z/^A B.csv", 1, 1_000),
        ("a/^A B.csv", 2, 2_000),
        ("C+.X.csv", 3, 3_000),
    ]:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"{HEADER}\n2022-01-03,1,1,1,{close},1\n")
        os.utime(path, (mtime, mtime))
    rows = collect_rows(
        parse_downloads(read_csv_folder(spark, str(tmp_path))),
        "file_id",
        "ticker",
        "close",
    )
    assert [row[1:] for row in rows] == [("^A B", 1), ("^A B", 2), ("C+.X", 3)]


def test_invalid_json_field_becomes_null_and_malformed_array_is_rejected(spark):
    record = json.dumps(
        make_bar("Å", "2022-01-03T23:00:00-05:00", 1.005, open="n/a", volume=1200.9)
    )
    payloads = [
        f"[{record}]",
        "[]",
        f"[{record}, {record[:20]}",
        f"[{record}, null]",
        record,
        f"[{record}]]",
        None,
    ]
    batches_df = make_df(
        spark,
        RECORD_BATCHES,
        [make_batch(*batch_args) for batch_args in enumerate(payloads)] * 2,
    )
    assert collect_rows(parse_batches(batches_df)) == [
        (0, 1, "Å", day("2022-01-03"), None, 1.005, 1.005, 1.005, 1200)
    ]
    assert collect_rows(find_unreadable_batches(batches_df), "batch_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_json_with_trailing_text_is_rejected(spark):
    suffixes = [
        ',"x":1',
        ',"x":null',
        ',"value":null',
        ',"closed":true}',
        "}]",
        '},{"value":null',
    ]
    batches_df = make_df(
        spark,
        RECORD_BATCHES,
        [
            make_batch(n, '[{"ticker":"A"}]' + suffix)
            for n, suffix in enumerate(suffixes)
        ],
    )
    assert parse_batches(batches_df).isEmpty() and find_unreadable_batches(
        batches_df
    ).count() == len(suffixes)
    confidences = [
        max_map_value(parse_json_number_map(lit('{"BUY":0.9}' + suffix)))
        for suffix in ["", *suffixes]
    ]
    assert spark.range(1).select(array(*confidences)).first()[0] == [0.9] + [
        None
    ] * len(suffixes)


def test_non_string_json_ticker_becomes_null(spark):
    tickers = [{"a": 1}, ["A"], True, 7, None, "7", 'é"']
    batches_df = make_df(
        spark,
        RECORD_BATCHES,
        [
            make_batch(
                1, json.dumps([{"ticker": ticker, "open": 1} for ticker in tickers])
            )
        ],
    )
    records = collect_rows(parse_batches(batches_df), "position", "ticker", "open")
    assert [record[1:] for record in records] == [(None, 1)] * 5 + [("7", 1), ('é"', 1)]


def test_json_files_are_read_as_batches(spark, tmp_path):
    (tmp_path / "bars.json").write_text(
        json.dumps([make_bar("A", "2022-01-03"), make_bar("B", "2022-01-03")], indent=2)
    )
    records_df = parse_batches(read_json_folder(spark, str(tmp_path)))
    assert collect_rows(records_df, "position", "ticker", "volume") == [
        (1, "A", 100),
        (2, "B", 100),
    ]


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(NoDataError):
        read_exported_bars(spark, str(tmp_path))
    export_bars(
        make_df(spark, MARKET_DATA, [make_bar("OLD", "2021-01-04")]), str(tmp_path)
    )
    export_dir = export_bars(
        make_df(
            spark, MARKET_DATA, [make_bar(" a ", "2022-01-03", 0, volume=2**60 + 1)]
        ),
        str(tmp_path),
    )

    records = [
        json.loads(line)
        for path in Path(export_dir).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert records == [make_bar(" a ", "2022-01-03", 0, volume=2**60 + 1)]
    assert collect_rows(read_exported_bars(spark, str(tmp_path))) == [
        (" a ", day("2022-01-03"), 0, 0, 0, 0, 2**60 + 1)
    ]
    assert (tmp_path / "notes.txt").exists()


def test_invalid_quote_files_are_skipped_and_reported(spark, tmp_path):
    matching_quote = make_quote(1, "A", "2022-01-03", INF)
    quotes = [
        matching_quote,
        matching_quote,
        make_quote(2, "a", "2022-01-03"),
        make_quote(3, "A", "2022-01-04"),
        make_quote(4, "A", None),
    ]
    pq.write_table(make_arrow_table(QUOTE_FEED, quotes), tmp_path / "gut ä.parquet")
    (tmp_path / "empty.parquet").touch()
    (tmp_path / "web page.parquet").write_text("<html>Too many requests</html>")

    landed = read_landed_quotes(spark, str(tmp_path))
    scanned_df = scan_quotes(landed.feed, ["A"], DateRange(last=day("2022-01-03")))
    assert collect_rows(scanned_df, "ticker", "close") == [("A", INF)] * 2
    assert [Path(path).name for (path,) in collect_rows(landed.skipped, "path")] == [
        "empty.parquet",
        "web%20page.parquet",
    ]


def test_parquet_file_with_corrupt_page_is_skipped_entirely_and_reported(
    spark, tmp_path
):
    pq.write_table(
        make_arrow_table(QUOTE_FEED, [make_quote(1, "SOUND", "2022-01-03")]),
        tmp_path / "sound.parquet",
    )
    path = tmp_path / "damaged.parquet"
    quotes = make_arrow_table(
        QUOTE_FEED, [make_quote(quote_id, "HALF", "2022-01-03") for quote_id in (2, 3)]
    )
    pq.write_table(quotes, path, row_group_size=1, use_dictionary=False)
    original_bytes = path.read_bytes()
    page_offset = pq.read_metadata(path).row_group(1).column(6).data_page_offset
    path.write_bytes(
        original_bytes[:page_offset] + b"\xff" * 40 + original_bytes[page_offset + 40 :]
    )

    landed = read_landed_quotes(spark, str(tmp_path))
    assert collect_rows(landed.feed, "ticker") == [("SOUND",)]
    assert collect_rows(landed.skipped) == [(f"file:{path}", "unreadable")]


def test_vendor_schema_and_ticker_partitions_map_to_standard_schema(spark, tmp_path):
    numeric_columns = {
        "Volume": [5],
        "Adj Close": [9.0],
        "Close": [4],
        "Low": [3.0],
        "High": [2.0],
        "Open": [1.0],
    }
    for ticker in ("007", "008"):
        (tmp_path / f"ticker={ticker}").mkdir()
        pq.write_table(
            pa.table({**numeric_columns, "Date": [datetime(2022, 1, 3)]}),
            tmp_path / f"ticker={ticker}/0.parquet",
        )
    scanned_df = scan_quotes(read_landed_quotes(spark, str(tmp_path)).feed, ["007"])
    assert collect_rows(scanned_df) == [("007", day("2022-01-03"), 1, 2, 3, 4, 5)]


def test_date_and_ticker_filters_prune_partitions(spark, tmp_path):
    for partition_dir in (
        "date=2022-01-03/ticker=A",
        "date=2022-01-03/ticker=B",
        "date=2021-01-04/ticker=A",
    ):
        (tmp_path / partition_dir).mkdir(parents=True)
        (tmp_path / partition_dir / "0.parquet").write_text(
            "would be reported if it were opened"
        )
    (tmp_path / "date=2021-01-04/ticker=A/empty.parquet").touch()
    pq.write_table(
        pa.table({"close": [4.0]}), tmp_path / "date=2022-01-03/ticker=A/0.parquet"
    )

    landed = read_landed_quotes(
        spark, str(tmp_path), DateRange(first=day("2022-01-01")), ["A"]
    )
    assert collect_rows(landed.feed, "ticker", "date", "close") == [
        ("A", day("2022-01-03"), 4)
    ]
    assert landed.skipped.isEmpty()
