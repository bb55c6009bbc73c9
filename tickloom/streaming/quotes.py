"""Streaming queries over the raw quote feed, which may contain duplicates, corrections and out-of-order quotes.

Lateness is unbounded, so these queries keep their state in the store's keyed tables instead of using a watermark.
The tables are partitioned by period and ticker bucket; a micro-batch reads and rewrites only the affected partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.dates import week_ending
from tickloom.functions.numbers import fits_in_type, to_exact_numeric
from tickloom.functions.rsi import DEFAULT_RULE, RsiRule
from tickloom.jobs.corrections import keeping_rsi_complete, refresh_weeks
from tickloom.operators.conform import accepted, with_reject_reason
from tickloom.operators.filters import filter_by_tickers
from tickloom.operators.indicators import with_provisional_rsi, compute_rsi_states
from tickloom.session import checkpoint_rows
from tickloom.sources.quotes import ARRIVAL_ORDER, feed_to_quotes
from tickloom.store import Store
from tickloom.streaming.runtime import start_batches
from tickloom.tables import MARKET_DATA, PRICE, RSI_CURRENT, RSI_PROVISIONAL

# Tables with fewer ticker buckets are rebucketed at stream startup. Use `Table.compact` to give a large table more.
MIN_BUCKETS = 8


def start_quote_ingest(
    store: Store, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each bar's valid quote with the highest id into the daily table. Invalid quotes are quarantined."""
    store[MARKET_DATA].require_buckets(MIN_BUCKETS)
    return start_batches(
        store,
        "quote_ingest",
        _validate_quotes(feed),
        lambda batch, tag: _upsert_market_data(store, batch, tag),
        interval,
    )


def start_corrected_rsi(
    store: Store,
    feed: DataFrame,
    rule: RsiRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the daily table and `rsi_current` up to date. Correcting a bar also recomputes its ticker's later weeks."""
    for spec in (MARKET_DATA, RSI_CURRENT):
        store[spec].require_buckets(MIN_BUCKETS)

    def process_batch(batch: DataFrame, tag: str) -> None:
        with keeping_rsi_complete(store, rule):
            _upsert_market_data(store, batch, tag)
            refresh_weeks(store, accepted(batch), rule)

    return start_batches(
        store, "corrected_rsi", _validate_quotes(feed), process_batch, interval
    )


def start_provisional_rsi(
    store: Store,
    feed: DataFrame,
    bars: DataFrame | None = None,
    rule: RsiRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one RSI per quote to `rsi_provisional`, treating the quote's price as its week's close.

    The history (the store's daily table unless `bars` is given) is read when the stream starts, so restart it
    after each week has been stored.
    """
    states = checkpoint_rows(
        compute_rsi_states(store[MARKET_DATA].read() if bars is None else bars, rule)
    )
    valid_df = feed.dropna(subset=["ticker", "date"]).filter(
        fits_in_type(col("close"), PRICE)
    )
    quotes = valid_df.select(
        "quote_id",
        "ticker",
        "date",
        to_exact_numeric(col("close"), PRICE).alias("close"),
    )

    def process_batch(batch: DataFrame, tag: str) -> None:
        # A duplicate quote falls in the same week as the original, so only those partitions are checked. Filtering
        # on the id range lets Parquet skip most of their data.
        min_id, max_id = batch.agg(F.min("quote_id"), F.max("quote_id")).first()
        existing_df = store[RSI_PROVISIONAL].read_partitions_of(
            batch.withColumn("week_start", week_ending("date"))
        )
        processed_df = existing_df.filter(col("quote_id").between(min_id, max_id))
        rsi_df = with_provisional_rsi(
            batch, filter_by_tickers(states, batch), rule
        ).distinct()
        store[RSI_PROVISIONAL].append(
            rsi_df.join(processed_df, "quote_id", "left_anti"), tag=tag
        )

    return start_batches(store, RSI_PROVISIONAL.name, quotes, process_batch, interval)


def _validate_quotes(feed: DataFrame) -> DataFrame:
    return with_reject_reason(feed_to_quotes(feed), MARKET_DATA)


def _upsert_market_data(store: Store, validated_df: DataFrame, tag: str) -> None:
    store.merge(
        MARKET_DATA,
        validated_df,
        last_by=ARRIVAL_ORDER,
        replaces=_is_later_delivery,
        tag=tag,
    )


def _is_later_delivery(incoming: Column, existing: Column) -> Column:
    """Return whether a quote should replace the existing bar: it has a different source or a higher `source_id`."""
    return ~incoming["source"].eqNullSafe(existing["source"]) | (
        incoming["source_id"] > existing["source_id"]
    )
