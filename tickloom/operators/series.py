"""Extension point for applying pandas functions per time series, for logic that Spark's built-ins cannot express."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.session import add_library_to_worker_path

SeriesFunction = Callable[[pd.DataFrame], pd.DataFrame | Mapping[str, object]]

_RESULTS_PER_BATCH = 256


def apply_per_series(
    df: DataFrame, func: SeriesFunction, schema: str, time_column: str = "date"
) -> DataFrame:
    """Apply `func` to each ticker's rows in time order, isolating failures per ticker.

    `func` returns a pandas DataFrame with the columns of `schema`, or a mapping for a single row. The output has
    `ticker`, `bars` (the series length), `failed`, the `schema` columns and `error_message`. If `func` raises or
    its result does not match the schema, the ticker gets one row with the error and null result columns.

    Each series is loaded fully into memory, so pass a table with one row per ticker and day or week, not an
    unbounded log. There are many short series, so they are sent to Python in sorted Arrow batches to avoid the
    per-group overhead of `applyInPandas`.
    """
    output_schema = StructType.fromDDL(
        f"ticker string, bars bigint, failed boolean, {schema}, error_message string"
    )
    arrow_schema = to_arrow_schema(output_schema)
    result_columns = StructType.fromDDL(schema).names

    def process_series(ticker: str, pdf: pd.DataFrame) -> pa.Table:
        status = {
            "ticker": ticker,
            "bars": len(pdf),
            "failed": False,
            "error_message": None,
        }
        try:
            result = func(pdf)
            if isinstance(result, Mapping):
                return pa.Table.from_pylist(
                    [status | {name: result[name] for name in result_columns}],
                    arrow_schema,
                )
            return pa.Table.from_pandas(
                result.assign(**status), arrow_schema, preserve_index=False
            )
        except Exception as error:
            failure = {
                "failed": True,
                "error_message": f"{type(error).__name__}: {error}",
            }
            return pa.Table.from_pylist([status | failure], arrow_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            process_series(ticker, pdf)
            for ticker, pdf in _iter_complete_series(batches)
        )
        for tables in batched(results, _RESULTS_PER_BATCH):
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    add_library_to_worker_path(df.sparkSession)
    return (
        df.repartition("ticker")
        .sortWithinPartitions("ticker", time_column)
        .mapInArrow(process_partition, output_schema)
    )


def max_drawdown(pdf: pd.DataFrame) -> dict[str, float]:
    """Return the largest peak-to-trough decline as a fraction of the peak. All closes must be positive."""
    closes = pdf["close"].to_numpy("float64")
    if (closes <= 0).any():
        raise ValueError("a close is zero or negative")
    peaks = np.maximum.accumulate(closes)
    return {"max_drawdown": ((peaks - closes) / peaks).max()}


def _iter_complete_series(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pd.DataFrame]]:
    """Yield each ticker and its rows from batches sorted by ticker. A series may span several batches."""
    chunks = (
        chunk
        for batch in batches
        for chunk in batch.to_pandas().groupby("ticker", sort=False)
    )
    for ticker, ticker_chunks in groupby(chunks, key=itemgetter(0)):
        yield ticker, pd.concat([pdf for _, pdf in ticker_chunks], ignore_index=True)
