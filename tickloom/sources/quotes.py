"""Normalize quote sources to a common schema and select the source for each ticker.

A quote is a raw bar with its `source` and its arrival order within that source: `source_id` (the feed
record, file or batch) and `position` within it. If a bar has several quotes, the latest takes precedence.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tickloom.functions.dates import DateRange, epoch_seconds, ingest_range
from tickloom.operators.filters import distinct_tickers
from tickloom.operators.joins import lookup_join
from tickloom.sources.vendor_csv import parse_downloads
from tickloom.tables import BAR_COLUMNS

FEED, CSV, JSON = "feed", "csv", "json"

ARRIVAL_ORDER = ("source_id", "position")


def feed_to_quotes(feed: DataFrame) -> DataFrame:
    """Convert primary feed records to the quote schema."""
    return _to_quotes(feed, FEED, "quote_id")


def csv_to_quotes(lines: DataFrame) -> DataFrame:
    """Convert parsed CSV lines to the quote schema."""
    return _to_quotes(lines, CSV, "file_id", "line_no")


def json_to_quotes(records: DataFrame) -> DataFrame:
    """Convert parsed JSON records to the quote schema."""
    return _to_quotes(records, JSON, "batch_id", "position")


def select_fallback_downloads(downloads: DataFrame, primary: DataFrame) -> DataFrame:
    """Return the downloads for tickers with no rows in `primary`. Other downloads are never parsed.

    A single primary row, even an invalid one, disables the fallback for its ticker. Vendors adjust prices
    differently, so missing days are not filled from another source.
    """
    return lookup_join(downloads, distinct_tickers(primary), ["ticker"], "left_anti")


def compute_source_coverage(
    watchlist: DataFrame, feed: DataFrame, downloads: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return each watchlist ticker's row count per source in `date_range` and the `source` an ingest would use."""

    def count_by_ticker(df: DataFrame, count_column: str) -> DataFrame:
        return (
            df.filter(date_range.covers("date"))
            .groupBy("ticker")
            .agg(count("*").alias(count_column))
        )

    source = (
        when(col("feed_rows") > 0, FEED)
        .when(col("csv_rows") > 0, CSV)
        .otherwise("none")
    )
    return (
        distinct_tickers(watchlist)
        .join(count_by_ticker(feed, "feed_rows"), "ticker", "left")
        .join(count_by_ticker(parse_downloads(downloads), "csv_rows"), "ticker", "left")
        .fillna(0)
        .withColumn("source", source)
    )


def build_download_requests(
    watchlist: DataFrame, bars: DataFrame, run_date: date
) -> DataFrame:
    """Build a download request per watchlist ticker: a backfill if it has no bars yet, otherwise the last week.

    The range is end-exclusive and is returned both as ISO dates and as Unix seconds.
    """
    stored_tickers = distinct_tickers(bars).withColumn("stored", lit(True))
    needs_backfill = col("stored").isNull()
    start = when(needs_backfill, ingest_range(run_date, backfill=True).first).otherwise(
        ingest_range(run_date).first
    )
    end = lit(run_date)
    return (
        distinct_tickers(watchlist)
        .join(stored_tickers, "ticker", "left")
        .select(
            "ticker",
            needs_backfill.alias("backfill"),
            start.cast("string").alias("start_date"),
            end.cast("string").alias("end_date"),
            epoch_seconds(start).alias("start_epoch"),
            epoch_seconds(end).alias("end_epoch"),
        )
    )


def _to_quotes(
    df: DataFrame, source: str, id_column: str, position_column: str | None = None
) -> DataFrame:
    position = col(position_column) if position_column else lit(1)
    return df.select(
        lit(source).alias("source"),
        col(id_column).alias("source_id"),
        position.alias("position"),
        *BAR_COLUMNS
    )
