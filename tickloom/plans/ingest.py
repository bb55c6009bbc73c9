"""Plans that ingest quotes and maintain the daily table."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from tickloom.errors import NoDataError
from tickloom.functions.dates import ingest_range
from tickloom.jobs.ingest import ingest_quotes, load_record_batches, merge_quotes
from tickloom.jobs.setup import create_store, count_rows_by_object
from tickloom.operators.conform import rejected, to_stored_types, with_reject_reason
from tickloom.plans.trial import trial_store
from tickloom.reports.operations import yearly_totals
from tickloom.sources.datasets import read_table, read_tables
from tickloom.sources.json_records import (
    export_bars,
    parse_batches,
    read_exported_bars,
    find_unreadable_batches,
)
from tickloom.sources.quotes import (
    build_download_requests,
    feed_to_quotes,
    compute_source_coverage,
)
from tickloom.sources.vendor_csv import parse_downloads, find_rejected_downloads
from tickloom.store import Store
from tickloom.tables import (
    BAR_COLUMNS,
    CORE_TABLES,
    JOB_RUNS,
    MARKET_DATA,
    QUOTE_FEED,
    RECORD_BATCHES,
    VALID_QUOTES,
    VENDOR_FILES,
    WATCHLIST,
)

RUN_DATE = date(2022, 1, 6)


def create_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the five core tables into a store, rerun the setup, and return row counts per table and view."""
    store = Store.scratch(spark)
    source_tables = {spec: read_table(spark, data_dir, spec) for spec in CORE_TABLES}
    create_store(store, source_tables)
    create_store(store, source_tables)
    return count_rows_by_object(store)


def daily_ingest_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run a weekday ingest for the watchlist and return the daily table with upserted bars flagged."""
    return _ingest(spark, data_dir, run_date).select(
        *BAR_COLUMNS, isnotnull("source").alias("written")
    )


def backfill_ingest_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill all history since 2020 and return the daily table with upserted bars flagged."""
    bars = _ingest(spark, data_dir, run_date, backfill=True)
    return bars.select(*BAR_COLUMNS, isnotnull("source").alias("written"))


def fallback_ingest_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest with a CSV fallback for tickers missing from the feed and return the daily bars with their source."""
    bars = _ingest(
        spark, data_dir, run_date, downloads=read_table(spark, data_dir, VENDOR_FILES)
    )
    return bars.select(*BAR_COLUMNS, coalesce("source", lit("stored")).alias("source"))


def ingest_run_log(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2022, 1, 5), RUN_DATE, date(2022, 2, 1)),
) -> DataFrame:
    """Run several ingests into an empty store and return the run log. Runs with no quotes are logged as failed."""
    store = Store.scratch(spark)
    feed, watchlist = read_tables(spark, data_dir, QUOTE_FEED, WATCHLIST)
    for run_date in run_dates:
        with suppress(NoDataError):
            ingest_quotes(store, feed, watchlist, run_date)
    return store[JOB_RUNS].read().drop("id", "created_at")


def upsert_daily_bars(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2022, 1, 11)
) -> DataFrame:
    """Upsert the full feed into the daily table and return each row tagged as inserted, updated or kept."""
    store = trial_store(spark, data_dir, MARKET_DATA)
    last_stored_id = store[MARKET_DATA].last_id()
    merge_quotes(store, feed_to_quotes(read_table(spark, data_dir, QUOTE_FEED)), now)
    action = (
        when(isnull("source"), "kept")
        .when(col("id") > last_stored_id, "inserted")
        .otherwise("updated")
    )
    return (
        store[MARKET_DATA]
        .read(provenance=True)
        .select(*MARKET_DATA.columns, action.alias("action"))
    )


def json_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the upstream JSON batches and return the daily table with each bar's source batch ID."""
    store = trial_store(spark, data_dir, MARKET_DATA)
    load_record_batches(store, read_table(spark, data_dir, RECORD_BATCHES))
    return (
        store[MARKET_DATA]
        .read(provenance=True)
        .select(*BAR_COLUMNS, col("source_id").alias("batch_id"))
    )


def conform_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid quotes, quarantine the rest, and return both cast to the daily table's types with reject reasons."""
    validated = with_reject_reason(
        read_table(spark, data_dir, QUOTE_FEED).select(*VALID_QUOTES.columns),
        VALID_QUOTES,
    )
    store = Store.scratch(spark)
    store.add(VALID_QUOTES, validated)
    rejects = to_stored_types(rejected(validated), VALID_QUOTES)
    return store[VALID_QUOTES].read().unionByName(rejects, allowMissingColumns=True)


def csv_quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the vendor CSV downloads into typed quotes and quarantine invalid downloads."""
    downloads = read_table(spark, data_dir, VENDOR_FILES)
    Store.scratch(spark).quarantine(
        (VENDOR_FILES.name, find_rejected_downloads(downloads))
    )
    return parse_downloads(downloads)


def json_records_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the upstream JSON batches into typed records and quarantine unreadable batches."""
    batches = read_table(spark, data_dir, RECORD_BATCHES)
    Store.scratch(spark).quarantine(
        (RECORD_BATCHES.name, find_unreadable_batches(batches))
    )
    return parse_batches(batches)


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily table as JSON records and read them back."""
    export_dir = Store.scratch(spark).path("exports")
    export_bars(read_table(spark, data_dir, MARKET_DATA), export_dir)
    return read_exported_bars(spark, export_dir)


def year_partitioned_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the daily table partitioned by year and return its control totals."""
    yearly_spec = replace(MARKET_DATA, grain="year")
    return yearly_totals(trial_store(spark, data_dir, yearly_spec)[yearly_spec].read())


def download_plan(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the date range to request per watchlist ticker, using the backfill range if it has no stored bars."""
    return build_download_requests(
        *read_tables(spark, data_dir, WATCHLIST, MARKET_DATA), run_date
    )


def source_fallback_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the source an ingest would use for each watchlist ticker, with row counts per source."""
    return compute_source_coverage(
        *read_tables(spark, data_dir, WATCHLIST, QUOTE_FEED, VENDOR_FILES),
        ingest_range(run_date)
    )


def _ingest(spark: SparkSession, data_dir: str, run_date: date, **options) -> DataFrame:
    store = trial_store(spark, data_dir, MARKET_DATA)
    feed, watchlist = read_tables(spark, data_dir, QUOTE_FEED, WATCHLIST)
    ingest_quotes(store, feed, watchlist, run_date, **options)
    return store[MARKET_DATA].read(provenance=True)
