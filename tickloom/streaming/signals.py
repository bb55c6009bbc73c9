"""Streaming queries for signal alerts and current signals."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.labels import is_known_signal
from tickloom.operators.signals import get_latest_signal_rows, find_signal_transitions
from tickloom.store import Store
from tickloom.streaming.runtime import WeeklyFold, start_batches
from tickloom.tables import SIGNAL_STATE, CURRENT_SIGNALS, SIGNAL_ALERTS


def start_signal_alerts(
    store: Store, weekly: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append an alert to `signal_alerts` only when a ticker's signal changes to BUY or SELL."""
    batch_handler = WeeklyFold(
        store,
        SIGNAL_STATE,
        SIGNAL_ALERTS,
        output=lambda df: find_signal_transitions(df).filter("is_new"),
    )
    labelled_df = weekly.filter(is_known_signal()).select(
        "ticker", "week_start", "signal", "rsi", "close"
    )
    return start_batches(
        store, SIGNAL_ALERTS.name, labelled_df, batch_handler, interval
    )


def start_current_signals(
    store: Store, signals: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest signal per ticker in `current_signals`, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        table = store[CURRENT_SIGNALS]
        table.overwrite(
            get_latest_signal_rows(table.read().unionByName(batch_df)), tag=tag
        )

    return start_batches(
        store,
        CURRENT_SIGNALS.name,
        signals.select(*CURRENT_SIGNALS.columns),
        process_batch,
        interval,
    )
