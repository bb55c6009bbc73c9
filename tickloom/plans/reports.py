"""Plans for market, data quality and operational reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.reports import backtest, market, operations, quality
from tickloom.sources.datasets import read_table, read_tables
from tickloom.sources.quotes import csv_to_quotes, feed_to_quotes
from tickloom.sources.vendor_csv import parse_downloads
from tickloom.store.catalog import VIEWS
from tickloom.tables import (
    JOB_RUNS,
    MARKET_DATA,
    MODEL_PREDICTIONS,
    QUOTE_FEED,
    RECORD_BATCHES,
    RSI_WEEKLY,
    TRADING_SIGNALS,
    VENDOR_FILES,
    WATCHLIST,
    WEEKLY_UPDATES,
)


def latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest signal per ticker and register the result as the `latest_signals` temp view."""
    return _read_view(spark, data_dir, "latest_signals")


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week returns and register the result as the `weekly_performance` temp view."""
    return _read_view(spark, data_dir, "weekly_performance")


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent bars for each watchlist ticker."""
    return market.recent_bars(*read_tables(spark, data_dir, MARKET_DATA, WATCHLIST))


def rsi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored RSI and signals for each watchlist ticker, ranked newest first."""
    return market.rsi_history(*read_tables(spark, data_dir, RSI_WEEKLY, WATCHLIST))


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's weekly signals over a grid of buy and sell RSI thresholds."""
    weekly = read_table(spark, data_dir, RSI_WEEKLY)
    return market.threshold_sweep(
        weekly, buy_below=(30, 37, 40), sell_above=(70, 77, 80)
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-week forward return for each emitted signal."""
    return market.forward_returns(
        *read_tables(spark, data_dir, TRADING_SIGNALS, MARKET_DATA)
    )


def signal_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's oversold, neutral and overbought streaks with their length and next signal."""
    return market.signal_streaks(read_table(spark, data_dir, RSI_WEEKLY))


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equity curves for a portfolio trading the stored signals and a benchmark holding all tickers."""
    return backtest.equal_weight_backtest(read_table(spark, data_dir, RSI_WEEKLY))


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round-trip trades (BUY to next SELL) implied by the stored signals."""
    return market.round_trips(read_table(spark, data_dir, RSI_WEEKLY))


def weekly_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly signal counts, mean RSI and advance/decline counts across all tickers."""
    return market.market_breadth(read_table(spark, data_dir, RSI_WEEKLY))


def approx_weekly_rsi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, middle and upper RSI bands per week across all tickers."""
    return market.rsi_bands(read_table(spark, data_dir, RSI_WEEKLY))


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's daily time series."""
    return quality.bar_gaps(read_table(spark, data_dir, MARKET_DATA))


def bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies in the stored bars, such as price jumps from unadjusted stock splits."""
    return quality.bar_anomalies(read_table(spark, data_dir, MARKET_DATA))


def input_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and files a full load of each raw input would quarantine, by reject reason."""
    inputs = read_tables(
        spark, data_dir, QUOTE_FEED, VENDOR_FILES, RECORD_BATCHES, WEEKLY_UPDATES
    )
    return quality.input_rejects(*inputs)


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision count and revision lag for each daily close in the feed."""
    return quality.quote_revisions(read_table(spark, data_dir, QUOTE_FEED))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor CSV closing prices against the feed."""
    downloads, feed = read_tables(spark, data_dir, VENDOR_FILES, QUOTE_FEED)
    return quality.reconcile_closes(
        csv_to_quotes(parse_downloads(downloads)), feed_to_quotes(feed)
    )


def approx_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row counts and approximate distinct counts, by arrival month and overall."""
    return quality.feed_summary(read_table(spark, data_dir, QUOTE_FEED))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and ticker counts for the daily, weekly and prediction tables as a single row."""
    tables = {"market": MARKET_DATA, "rsi": RSI_WEEKLY, "prediction": MODEL_PREDICTIONS}
    return operations.table_counts(
        {name: read_table(spark, data_dir, spec) for name, spec in tables.items()}
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and weekly data coverage for every known ticker."""
    return operations.series_coverage(
        *read_tables(spark, data_dir, WATCHLIST, MARKET_DATA, RSI_WEEKLY)
    )


def job_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scheduled job's attempts, failures, days pending a rerun, records processed and duration."""
    return operations.job_health(read_table(spark, data_dir, JOB_RUNS))


def _read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source_spec, build_view = VIEWS[name]
    build_view(read_table(spark, data_dir, source_spec)).createOrReplaceTempView(name)
    return spark.table(name)
