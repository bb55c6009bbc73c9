"""Test data builders and a reference RSI implementation. All tickers and prices are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.tables import PRICE_COLUMNS, TIMESTAMP, TableSpec

NAN, INF = float("nan"), float("inf")

FIRST_SUNDAY = date(2021, 1, 3)

NO_RETRY_DELAY = timedelta(0)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def nth_sunday(n: int) -> date:
    return FIRST_SUNDAY + timedelta(weeks=n)


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table for `spec`. Dates may be strings, decimals may be floats, and `id` defaults to the row number."""

    def cast_value(value, data_type):
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and data_type in ("date", TIMESTAMP):
            return (date if data_type == "date" else datetime).fromisoformat(value)
        return value

    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
    records = [
        {
            field.name: cast_value(row.get(field.name), field.type)
            for field in spec.fields
        }
        for row in rows_with_ids
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(spec.schema))
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def make_bar(ticker, trade_date, close=10.0, **overrides) -> dict:
    return {
        "ticker": ticker,
        "date": trade_date,
        **dict.fromkeys(PRICE_COLUMNS, close),
        "volume": 100,
        **overrides,
    }


def make_quote(quote_id, ticker, trade_date, close=10.0, **overrides) -> dict:
    return (
        make_bar(
            ticker, trade_date, close, quote_id=quote_id, fetched_at="2022-01-05T18:00"
        )
        | overrides
    )


def make_weekly_bar(
    ticker, end_date, close=10.0, rsi=50, signal="NEUTRAL", **overrides
) -> dict:
    return (
        make_bar(
            ticker,
            None,
            close,
            week_start=end_date,
            week_end=end_date,
            rsi=rsi,
            signal=signal,
        )
        | overrides
    )


def make_signal(ticker, trade_date, signal="BUY", **overrides) -> dict:
    return {
        "ticker": ticker,
        "signal_date": trade_date,
        "signal": signal,
        "rsi": 30,
        "price": 10,
        "confidence": 0.8,
        **overrides,
    }


def make_corporate_action(action_id, ticker, effective_date, split_ratio) -> dict:
    return {
        "action_id": action_id,
        "ticker": ticker,
        "effective_date": effective_date,
        "split_ratio": split_ratio,
    }


def make_download(file_id, ticker, body, http_status=200) -> dict:
    return {
        "file_id": file_id,
        "ticker": ticker,
        "http_status": http_status,
        "body": body,
        "fetched_at": "2022-01-06",
    }


def make_batch(batch_id, payload) -> dict:
    return {"batch_id": batch_id, "payload": payload, "created_at": "2022-01-06"}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to floats."""
    selected_df = df.select(*columns) if columns else df
    sorted_rows = selected_df.orderBy(*selected_df.columns).collect()
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in sorted_rows
    ]


def collect_values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [value for _, value in collect_rows(df, order_by, column)]


def reference_rsi(closes: list[float], period: int = 14) -> list[float]:
    avg_gain = avg_loss = 0.0
    values = []
    for prev_close, close in zip([closes[0], *closes], closes):
        avg_gain = ((period - 1) * avg_gain + max(close - prev_close, 0)) / period
        avg_loss = ((period - 1) * avg_loss + max(prev_close - close, 0)) / period
        values.append(100 - 100 / (1 + avg_gain / (avg_loss or 1e-10)))
    return values


def reference_signal(rsi: float) -> str:
    return "BUY" if rsi < 37 else "SELL" if rsi > 77 else "NEUTRAL"
