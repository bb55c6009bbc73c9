"""Jobs that ingest daily bars into the store."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.errors import NoDataError
from tickloom.functions.dates import ingest_range, timestamp_literal
from tickloom.jobs.runlog import RETRY_PAUSE, make_idempotency_tag, run_logged
from tickloom.operators.conform import REJECT_REASON, with_reject_reason
from tickloom.operators.filters import (
    Tickers,
    filter_skewed_by_tickers,
    find_missing_tickers,
)
from tickloom.session import cached, caches
from tickloom.sources.json_records import parse_batches, find_unreadable_batches
from tickloom.sources.quote_files import read_landed_quotes
from tickloom.sources.quotes import (
    ARRIVAL_ORDER,
    csv_to_quotes,
    select_fallback_downloads,
    feed_to_quotes,
    json_to_quotes,
)
from tickloom.sources.vendor_csv import parse_downloads, find_rejected_downloads
from tickloom.store import LoadResult, Problem, Store
from tickloom.tables import (
    MARKET_DATA,
    QUOTE_FEED,
    RECORD_BATCHES,
    VENDOR_FILES,
    WATCHLIST,
)

JOB_NAME = "fetch_market_data"
RETRIES = 3


def ingest_quotes(
    store: Store,
    feed: DataFrame | str,
    tickers: Tickers,
    run_date: date,
    *,
    downloads: DataFrame | None = None,
    backfill: bool = False,
    as_fetched_then: bool = False,
    retries: int = RETRIES,
    pause: timedelta = RETRY_PAUSE,
) -> LoadResult:
    """Run the weekday ingest: merge the last week's quotes for `tickers` into the daily table and log the run.

    `feed` is a DataFrame of raw feed records or a landing directory. Consecutive runs overlap to capture late and
    corrected bars; `backfill` extends the range to full history. `as_fetched_then` replays a run point-in-time, excluding
    quotes fetched after `run_date`. `downloads` provides a fallback source for tickers missing from the feed.
    Invalid quotes, unusable files and tickers without data are quarantined only once, even if the run is retried.

    Raises:
        NoDataError: if no source has a quote in the date range.
    """
    date_range = ingest_range(run_date, backfill)
    tag = make_idempotency_tag(JOB_NAME)

    def run_attempt() -> LoadResult:
        feed_df, problems = feed, []
        if isinstance(feed, str):
            feed_df, skipped_files = read_landed_quotes(
                store.spark, feed, date_range, tickers
            )
            problems.append((QUOTE_FEED.name, skipped_files))
        if as_fetched_then:
            feed_df = feed_df.filter(
                col("fetched_at") < timestamp_literal(run_date + timedelta(days=1))
            )

        with caches() as cache:
            quotes = filter_skewed_by_tickers(
                feed_to_quotes(feed_df).filter(date_range.covers("date")), tickers
            )
            # One week is a small fraction of the feed and worth caching. For a backfill, rescanning is faster.
            quotes = quotes if backfill else cache(quotes)
            if downloads is not None:
                fallback_df = cache(
                    select_fallback_downloads(
                        filter_skewed_by_tickers(downloads, tickers), quotes
                    )
                )
                quotes = quotes.unionByName(
                    cache(
                        csv_to_quotes(parse_downloads(fallback_df)).filter(
                            date_range.covers("date")
                        )
                    )
                )
                problems.append(
                    (VENDOR_FILES.name, find_rejected_downloads(fallback_df))
                )

            missing_tickers = find_missing_tickers(quotes, tickers).withColumn(
                "run_date", lit(run_date)
            )
            problems.append(
                (
                    WATCHLIST.name,
                    missing_tickers.withColumn(REJECT_REASON, lit("no_data")),
                )
            )
            result = merge_quotes(
                store,
                quotes.withColumn("run_date", lit(run_date)),
                problems=problems,
                tag=tag,
            )
        if not result.total:
            raise NoDataError(
                f"no quote is dated from {date_range.first} to {date_range.last}"
            )
        return result

    return run_logged(
        store,
        JOB_NAME,
        run_date,
        run_attempt,
        lambda result: result.accepted,
        retries,
        pause,
    )


def merge_quotes(
    store: Store,
    quotes: DataFrame,
    now: datetime | None = None,
    problems: Sequence[Problem] = (),
    tag: str | None = None,
) -> LoadResult:
    """Upsert the latest valid quote for each bar into the daily table. Updating a bar resets its `created_at`."""
    validated_df = with_reject_reason(quotes, MARKET_DATA)
    return store.merge(
        MARKET_DATA,
        validated_df,
        last_by=ARRIVAL_ORDER,
        now=now,
        problems=problems,
        tag=tag,
    )


def load_record_batches(store: Store, batches: DataFrame) -> LoadResult:
    """Merge bars from JSON record batches, quarantining unreadable batches and invalid records.

    Raises:
        NoDataError: if the batches contain no records.
    """
    store.quarantine((RECORD_BATCHES.name, find_unreadable_batches(batches)))
    with cached(json_to_quotes(parse_batches(batches))) as quotes:
        result = merge_quotes(store, quotes)
    if not result.total:
        raise NoDataError("no batch holds a record")
    return result
