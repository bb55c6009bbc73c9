"""Build signal log rows from labelled weekly data, and the `latest_signals` and `weekly_performance` views."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from tickloom.functions.labels import is_actionable, is_known_signal
from tickloom.functions.numbers import percent_change
from tickloom.operators.ordering import last_per_key, series_window

# Confidence assigned to signals produced by the threshold rule rather than a model.
RULE_CONFIDENCE = 0.80


def max_week_start(weekly: DataFrame) -> Column:
    """Return the maximum `week_start` across all tickers as a scalar subquery."""
    return weekly.agg(F.max("week_start")).scalar()


def filter_latest_week(weekly: DataFrame) -> DataFrame:
    """Filter to the latest week overall, so tickers that have stopped trading do not produce stale signals."""
    return weekly.filter(col("week_start") == max_week_start(weekly))


def to_signal_rows(
    weekly: DataFrame, signal_date: date | Column, confidence: float = RULE_CONFIDENCE
) -> DataFrame:
    """Project BUY and SELL weeks to the signal log schema. `signal_date` is the run date, not the candle date."""
    return weekly.filter(is_actionable()).select(
        "ticker",
        lit(signal_date).alias("signal_date"),
        "signal",
        "rsi",
        col("close").alias("price"),
        lit(confidence).alias("confidence"),
        "week_start",
    )


def find_signal_transitions(weekly: DataFrame) -> DataFrame:
    """Return the weeks where a ticker's signal changes to BUY or SELL, with `prev_signal`. Skip unlabelled weeks."""
    lagged_df = weekly.filter(is_known_signal()).withColumn(
        "prev_signal", lag("signal").over(series_window())
    )
    return lagged_df.filter(
        is_actionable() & ~col("signal").eqNullSafe(col("prev_signal"))
    )


def get_latest_signal_rows(signals: DataFrame) -> DataFrame:
    """Return the latest signal log row per ticker. For reruns of the same date, keep the most recently written row."""
    return last_per_key(signals, ["ticker"], by=["signal_date", "created_at", "id"])


def latest_signals(signals: DataFrame) -> DataFrame:
    """Build the view of each ticker's latest signal. NEUTRAL is never emitted, so the latest signal may be stale."""
    return get_latest_signal_rows(signals).select(
        "ticker", "signal", "rsi", "price", "confidence", "signal_date"
    )


def weekly_performance(weekly: DataFrame) -> DataFrame:
    """Build the view of each week's close, RSI and signal, with the percent return since the ticker's previous row."""
    return weekly.select(
        "ticker",
        "week_start",
        "close",
        "rsi",
        "signal",
        lag("close").over(series_window()).alias("prev_close"),
    ).withColumn("week_return_pct", percent_change(col("prev_close"), col("close")))
