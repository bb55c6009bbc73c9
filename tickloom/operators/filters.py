"""Row filters shared by the jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tickloom.errors import NoDataError
from tickloom.operators.joins import lookup_join
from tickloom.session import create_local_df

Tickers = DataFrame | Collection[str] | None

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead of Spark's broadcast hash table, excluding the ticker string, which is stored twice.
_BYTES_PER_ENTRY = 64


def filter_by_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter by exact match on `tickers`: one symbol, a list, a DataFrame with a `ticker` column, or None for all."""
    if tickers is None:
        return df
    if isinstance(tickers, DataFrame):
        return df.join(distinct_tickers(tickers), "ticker", "left_semi")
    return df.filter(col("ticker").isin(_names(tickers)))


def filter_skewed_by_tickers(
    df: DataFrame, tickers: Tickers, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Filter like `filter_by_tickers`, for data that may be skewed by ticker.

    A DataFrame of tickers is broadcast if its estimated size is within `max_bytes`; otherwise hot tickers are salted.
    """
    if not isinstance(tickers, DataFrame):
        return filter_by_tickers(df, tickers)
    estimated_bytes = (
        tickers.agg(F.sum(2 * octet_length("ticker") + _BYTES_PER_ENTRY)).first()[0]
        or 0
    )
    if estimated_bytes <= max_bytes:
        return df.join(broadcast(tickers.select("ticker")), "ticker", "left_semi")
    return lookup_join(df, distinct_tickers(tickers), ["ticker"], "left_semi")


def find_missing_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Return the requested tickers that do not appear in `df`."""
    if not isinstance(tickers, DataFrame):
        tickers = create_local_df(
            df.sparkSession,
            [(ticker,) for ticker in _names(tickers or ())],
            "ticker string",
        )
    return distinct_tickers(tickers).join(distinct_tickers(df), "ticker", "left_anti")


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers in `df`."""
    return df.select("ticker").distinct()


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return `df`, or raise `NoDataError` with `message` if it is empty."""
    if df.isEmpty():
        raise NoDataError(message)
    return df


def _names(tickers: Collection[str]) -> list[str]:
    return [tickers] if isinstance(tickers, str) else list(tickers)
