"""Compute closed weekly candles and their RSI from a stream of finalized daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when, window
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.dates import (
    INGEST_OVERLAP_DAYS,
    days_since_first_monday,
    week_ending,
)
from tickloom.functions.rsi import DEFAULT_RULE, RsiRule
from tickloom.operators.candles import candle_aggregates
from tickloom.operators.conform import REJECT_REASON
from tickloom.operators.indicators import resume_rsi
from tickloom.store import Store
from tickloom.streaming.runtime import WeeklyFold, read_once, start_batches
from tickloom.tables import RSI_STATE, CLOSED_CANDLES, CLOSED_RSI


def aggregate_closed_candles(
    bars: DataFrame, lateness_days: int = INGEST_OVERLAP_DAYS
) -> DataFrame:
    """Emit each weekly candle once any ticker has a bar dated more than `lateness_days` after that week's Sunday.

    The input must be deduplicated. Bars may lag the latest event time by `lateness_days`; late bars for closed weeks
    are dropped. Spark's state store holds the open windows, two or three per ticker.
    """
    # Event time is measured from the calendar's first Monday. This aligns the windows with weeks in any session
    # time zone and keeps pre-1970 bars ahead of Spark's initial watermark.
    events = bars.withColumn(
        "event_time",
        timestamp_seconds(days_since_first_monday("date").cast("bigint") * 86_400),
    )
    return (
        events.withWatermark("event_time", f"{lateness_days} days")
        .groupBy("ticker", window("event_time", "7 days"))
        .agg(week_ending(F.max("date")).alias("week_start"), *candle_aggregates())
        .withColumn("week_end", col("week_start"))
        .select(*CLOSED_CANDLES.columns)
    )


def start_closed_candles(
    store: Store, bars: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each week's final candle to `closed_candles`. Candles whose volume overflows bigint are quarantined."""

    def append_candles(candles: DataFrame, tag: str) -> None:
        validated_df = candles.withColumn(
            REJECT_REASON, when(col("volume").isNull(), "volume")
        )
        store.add(CLOSED_CANDLES, validated_df, tag=tag)

    return start_batches(
        store,
        CLOSED_CANDLES.name,
        aggregate_closed_candles(bars),
        read_once(append_candles),
        interval,
    )


def start_closed_rsi(
    store: Store,
    bars: DataFrame,
    rule: RsiRule = DEFAULT_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each week's RSI and signal to `closed_rsi` as it closes, keeping each ticker's averages as state."""
    process_batch = WeeklyFold(
        store,
        RSI_STATE,
        CLOSED_RSI,
        advance=lambda weeks: resume_rsi(weeks, "week_start", rule),
        output=lambda weeks: weeks.filter("is_new"),
    )
    weekly_closes = aggregate_closed_candles(bars).select(
        "ticker", "week_start", "close"
    )
    return start_batches(
        store, CLOSED_RSI.name, weekly_closes, read_once(process_batch), interval
    )
