"""RSI and MACD over price series.

Price changes are relative to the previous row, regardless of date gaps. There is no warm-up period: both RSI
averages start at 0, so every series begins with RSI 0 and a BUY signal, and a flat series keeps those values.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    date_sub,
    explode,
    first,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions.dates import LOOKBACK_DAYS, lookback_range, week_ending
from tickloom.functions.rsi import (
    DEFAULT_RULE,
    RsiRule,
    gain_and_loss,
    rsi_from_averages,
)
from tickloom.operators.candles import weekly_candles, weekly_closes
from tickloom.operators.joins import asof_join
from tickloom.operators.ordering import series_window
from tickloom.operators.smoothing import AverageSpec, with_recursive_averages

_GAIN_LOSS_NAMES = ("gain", "loss")


def with_rsi(
    closes: DataFrame,
    time_column: str,
    rule: RsiRule = DEFAULT_RULE,
    keys: Sequence[str] = ("ticker",),
    price_column: str = "close",
) -> DataFrame:
    """Add `avg_gain`, `avg_loss`, `rsi` and `signal`, computed from `price_column` for each series."""
    return _with_rsi_from_gain_loss(
        _with_gain_loss(closes, time_column, keys, price_column),
        time_column,
        rule,
        keys,
    )


def resume_rsi(
    closes: DataFrame, time_column: str, rule: RsiRule = DEFAULT_RULE
) -> DataFrame:
    """Compute RSI like `with_rsi`, seeding each series from its first row's `avg_gain` and `avg_loss` if present."""
    gain_loss_df = _with_gain_loss(closes, time_column, ["ticker"])
    seeded_df = gain_loss_df.withColumns(
        {f"_{name}": coalesce(f"avg_{name}", f"_{name}") for name in _GAIN_LOSS_NAMES}
    )
    return _with_rsi_from_gain_loss(seeded_df, time_column, rule, ["ticker"])


def compute_weekly_rsi(
    bars: DataFrame, rule: RsiRule = DEFAULT_RULE, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Aggregate daily bars into weekly candles and add the average gain and loss, RSI and signal."""
    return with_rsi(weekly_candles(bars, keys).drop("bars"), "week_start", rule, keys)


def compute_rsi_by_period(
    bars: DataFrame, periods: Sequence[int], rule: RsiRule = DEFAULT_RULE
) -> DataFrame:
    """Compute weekly RSI and signal for all `periods` in one pass, exploding to one row per period only at the end."""
    gain_loss_df = _with_gain_loss(weekly_closes(bars), "week_start", ["ticker"])
    specs = {
        f"{name}_{period}": AverageSpec(f"_{name}", 1 / period)
        for period in periods
        for name in _GAIN_LOSS_NAMES
    }
    rsi_structs = [
        struct(
            lit(period).alias("period"),
            rsi_from_averages(col(f"gain_{period}"), col(f"loss_{period}")).alias(
                "rsi"
            ),
        )
        for period in periods
    ]
    smoothed_df = with_recursive_averages(gain_loss_df, specs, "week_start")
    exploded_df = smoothed_df.select(
        "ticker", "week_start", inline(array(*rsi_structs))
    )
    return exploded_df.withColumn("signal", rule.signal(col("rsi")))


def compute_lookback_drift(
    bars: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    rule: RsiRule = DEFAULT_RULE,
) -> DataFrame:
    """Compare each active ticker's latest RSI over its full history with the RSI over the lookback window only.

    A lookback run restarts the averages from 0, and after 26 weeks that initial value still has a weight of about 1/6.
    """
    in_lookback = lookback_range(run_date, lookback_days).covers("date")
    closes = (
        bars.filter(lookback_range(run_date, None).covers("date"))
        .groupBy("ticker", week_ending("date").alias("week_start"))
        .agg(
            max_by("close", "date").alias("close"), bool_or(in_lookback).alias("recent")
        )
    )
    spans = when(col("recent"), lit(["full", "lookback"])).otherwise(lit(["full"]))
    rsi_by_span = with_rsi(
        closes.withColumn("span", explode(spans)),
        "week_start",
        rule,
        ["ticker", "span"],
    )
    latest_rsi = rsi_by_span.groupBy("ticker").agg(
        F.max("week_start").alias("week_start"),
        *(
            max_by("rsi", when(col("span") == span, col("week_start"))).alias(
                f"rsi_{span}"
            )
            for span in ("full", "lookback")
        ),
    )
    return (
        latest_rsi.filter(col("rsi_lookback").isNotNull())
        .withColumns(
            {
                f"signal_{span}": rule.signal(col(f"rsi_{span}"))
                for span in ("full", "lookback")
            }
        )
        .withColumn("same_signal", col("signal_full") == col("signal_lookback"))
    )


def compute_rsi_states(bars: DataFrame, rule: RsiRule = DEFAULT_RULE) -> DataFrame:
    """Return each week's close and average gain and loss, the state needed to update RSI incrementally."""
    return with_rsi(weekly_closes(bars), "week_start", rule).drop("rsi", "signal")


def with_provisional_rsi(
    quotes: DataFrame, states: DataFrame, rule: RsiRule = DEFAULT_RULE
) -> DataFrame:
    """Add `week_start` and a provisional `rsi` and `signal`, treating each quote's `close` as the weekly close.

    Each quote is evaluated independently against its ticker's latest `compute_rsi_states` row from an earlier week.
    """
    previous_states = states.withColumnsRenamed(
        {"week_start": "last_week", "close": "last_close"}
    )
    quotes_with_week = quotes.withColumn("week_start", week_ending("date")).withColumn(
        "week_before", date_sub("week_start", 7)
    )
    gain_loss = gain_and_loss(
        col("close").cast("double") - col("last_close").cast("double")
    )
    updated_averages = {
        name: ((rule.period - 1) * coalesce(name, lit(0.0)) + change) / rule.period
        for name, change in zip(("avg_gain", "avg_loss"), gain_loss)
    }
    averages = asof_join(
        quotes_with_week, previous_states, "week_before", "last_week"
    ).withColumns(updated_averages)
    return _with_rsi_from_averages(averages, rule).select(
        *quotes.columns, "week_start", "rsi", "signal"
    )


def with_macd(
    closes: DataFrame, time_column: str, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Add `ema_fast`, `ema_slow`, their difference `macd`, and the signal line `macd_signal` (the EMA of `macd`)."""
    # Subtract the first close so that a flat series is all zeros and its MACD is exactly 0.
    first_close = first("close").over(series_window(time_column))
    rebased_df = closes.withColumn("_first", first_close.cast("double")).withColumn(
        "_move", col("close") - col("_first")
    )
    ema_specs = {
        "ema_fast": AverageSpec("_move", 2 / (fast + 1)),
        "ema_slow": AverageSpec("_move", 2 / (slow + 1)),
    }
    macd_df = with_recursive_averages(rebased_df, ema_specs, time_column).withColumns(
        {
            "macd": col("ema_fast") - col("ema_slow"),
            **{name: col("_first") + col(name) for name in ema_specs},
        }
    )
    signal_specs = {"macd_signal": AverageSpec("macd", 2 / (signal + 1))}
    return with_recursive_averages(
        macd_df.drop("_first", "_move"), signal_specs, time_column
    )


def _with_gain_loss(
    closes: DataFrame,
    time_column: str,
    keys: Sequence[str],
    price_column: str = "close",
) -> DataFrame:
    close = col(price_column).cast("double")
    changes = closes.withColumn(
        "_change",
        close - lag(close).over(Window.partitionBy(*keys).orderBy(time_column)),
    )
    gain, loss = gain_and_loss(col("_change"))
    return changes.withColumns({"_gain": gain, "_loss": loss}).drop("_change")


def _with_rsi_from_gain_loss(
    df: DataFrame, time_column: str, rule: RsiRule, keys: Sequence[str]
) -> DataFrame:
    specs = {
        f"avg_{name}": AverageSpec(f"_{name}", 1 / rule.period)
        for name in _GAIN_LOSS_NAMES
    }
    return _with_rsi_from_averages(
        with_recursive_averages(df, specs, time_column, keys).drop("_gain", "_loss"),
        rule,
    )


def _with_rsi_from_averages(averages: DataFrame, rule: RsiRule) -> DataFrame:
    rsi_df = averages.withColumn(
        "rsi", rsi_from_averages(col("avg_gain"), col("avg_loss"))
    )
    return rsi_df.withColumn("signal", rule.signal(col("rsi")))
