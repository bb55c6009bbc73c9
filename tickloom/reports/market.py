"""Reports on prices, RSI and signals."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    inline_outer,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from tickloom.functions.labels import BUY, SELL, SIGNALS, is_actionable, is_known_signal
from tickloom.functions.numbers import percent_change
from tickloom.functions.rsi import classify_signal
from tickloom.operators.filters import Tickers, filter_by_tickers
from tickloom.operators.joins import asof_join
from tickloom.operators.ordering import (
    with_global_row_number,
    sort_series,
    series_window,
    top_n_per_key,
)
from tickloom.operators.signals import weekly_performance
from tickloom.tables import BAR_COLUMNS

# Limits the relative rank error of quantile sketches to 0.1%.
SKETCH_ACCURACY = 1_000


def recent_bars(bars: DataFrame, tickers: Tickers, limit: int = 10) -> DataFrame:
    """Return each ticker's latest `limit` bars, with `position` 1 for the most recent."""
    return top_n_per_key(
        filter_by_tickers(bars.select(*BAR_COLUMNS), tickers),
        ["ticker"],
        [desc("date")],
        limit,
        "position",
    )


def rsi_history(weekly: DataFrame, tickers: Tickers) -> DataFrame:
    """Return each ticker's stored RSI and signals, sorted for display, with `position` 1 for the latest week."""
    recency_window = Window.partitionBy("ticker").orderBy(
        desc("week_end"), desc("week_start")
    )
    position = row_number().over(recency_window).alias("position")
    history = filter_by_tickers(weekly, tickers).select(
        "ticker", position, "week_end", "rsi", "signal"
    )
    return sort_series(history, "position")


def performance_board(performance: DataFrame, signals: DataFrame) -> DataFrame:
    """Join weekly performance to each ticker's latest signal, numbering rows by ticker, then week descending."""
    latest = signals.select("ticker", "signal", "signal_date").toDF(
        "ticker", "latest_signal", "latest_signal_date"
    )
    numbered = with_global_row_number(
        performance, [asc("ticker"), desc("week_start")], "position"
    )
    return numbered.join(latest, "ticker", "left").select(
        "position", *performance.columns, *latest.columns[1:]
    )


def threshold_sweep(
    weekly: DataFrame, buy_below: Sequence[int], sell_above: Sequence[int]
) -> DataFrame:
    """Count the weeks per label, and the labels that would change, for each ticker and threshold pair.

    All pairs are evaluated in a single aggregation, so only one row per ticker is shuffled.
    """
    threshold_counts = []
    for buy_threshold, sell_threshold in product(buy_below, sell_above):
        label = classify_signal(col("rsi"), buy_threshold, sell_threshold)
        threshold_counts.append(
            struct(
                lit(buy_threshold).alias("buy_below"),
                lit(sell_threshold).alias("sell_above"),
                *(
                    count_if(label == signal).alias(f"{signal.lower()}_weeks")
                    for signal in SIGNALS
                ),
                count_if(~label.eqNullSafe(col("signal"))).alias("changed_weeks"),
            )
        )
    weeks = weekly.withColumn("rsi", col("rsi").cast("double"))
    ticker_counts = weeks.groupBy("ticker").agg(
        array(*threshold_counts).alias("outcomes")
    )
    return ticker_counts.select("ticker", inline_outer("outcomes"))


def signal_streaks(weekly: DataFrame) -> DataFrame:
    """Return each streak of identical signals with its date range and next signal. Unlabelled weeks are ignored."""
    ticker_window = series_window()
    is_streak_start = ~col("signal").eqNullSafe(lag("signal").over(ticker_window))
    flagged = weekly.filter(is_known_signal()).withColumn("starts", is_streak_start)
    streak_start = last(when(col("starts"), col("week_start")), ignorenulls=True).over(
        ticker_window
    )
    return (
        flagged.withColumn("first_week", streak_start)
        .groupBy("ticker", "first_week", "signal")
        .agg(
            F.max("week_start").alias("last_week"),
            count("*").alias("weeks"),
            min_by("close", "week_start").alias("first_close"),
            max_by("close", "week_start").alias("last_close"),
        )
        .withColumn("next_signal", lead("signal").over(series_window("first_week")))
        .select(
            "ticker",
            "first_week",
            "last_week",
            "signal",
            "weeks",
            "first_close",
            "last_close",
            "next_signal",
        )
    )


def round_trips(weekly: DataFrame) -> DataFrame:
    """Return round-trip trades that enter at a BUY week's close and exit at the next SELL week's close.

    A BUY with an open position or a SELL without one is ignored. Open trades have null exit columns.
    """
    ticker_window = series_window()
    signals = weekly.filter(is_actionable()).withColumn(
        "previous", lag("signal", default=SELL).over(ticker_window)
    )
    trades = signals.filter(col("signal") != col("previous")).select(
        "ticker",
        "signal",
        col("week_start").alias("entry_week"),
        col("close").alias("entry_close"),
        lead("week_start").over(ticker_window).alias("exit_week"),
        lead("close").over(ticker_window).alias("exit_close"),
    )
    entries = trades.filter(col("signal") == BUY).drop("signal")
    return entries.withColumn(
        "return_pct", percent_change(col("entry_close"), col("exit_close"))
    )


def market_breadth(weekly: DataFrame) -> DataFrame:
    """Compute weekly signal counts, mean RSI and advance/decline counts across all tickers."""
    return (
        weekly_performance(weekly)
        .groupBy("week_start")
        .agg(
            count("*").alias("tickers"),
            *(
                count_if(col("signal") == signal).alias(f"{signal.lower()}_count")
                for signal in SIGNALS
            ),
            (count("*") - count_if(is_known_signal())).alias("other_count"),
            try_divide(F.sum("rsi").cast("double"), count("rsi")).alias("mean_rsi"),
            count_if(col("close") > col("prev_close")).alias("risers"),
            count_if(col("close") < col("prev_close")).alias("fallers"),
        )
    )


def rsi_bands(
    weekly: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate market-wide RSI percentiles per week, for comparison with the fixed thresholds."""
    quantile_levels = [percentile / 100 for percentile in percentiles]
    weekly_quantiles = (
        weekly.filter(col("rsi").isNotNull())
        .groupBy("week_start")
        .agg(
            count("*").alias("tickers"),
            percentile_approx(
                col("rsi").cast("double"), quantile_levels, SKETCH_ACCURACY
            ).alias("bands"),
        )
    )
    bands = (
        col("bands")[index].alias(f"rsi_p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return weekly_quantiles.select("week_start", "tickers", *bands)


def forward_returns(
    signals: DataFrame, bars: DataFrame, horizon_days: int = 28, max_age_days: int = 6
) -> DataFrame:
    """Compute each emitted signal's return over `horizon_days` and whether it matches the signal's direction.

    Prices come from an as-of join to the ticker's latest close that is at most `max_age_days` old.
    """
    signal_columns = ("id", "ticker", "signal_date", "signal")
    lookups = signals.select(
        *signal_columns, explode(lit([0, horizon_days])).alias("days_later")
    )
    lookups = lookups.withColumn("day", date_add("signal_date", "days_later"))
    joined = asof_join(
        lookups, bars.select("ticker", "date", "close"), "day", "date", max_age_days
    )
    signal_closes = joined.groupBy(*signal_columns).agg(
        F.max(when(col("days_later") == 0, col("close"))).alias("base_close"),
        F.max(when(col("days_later") == horizon_days, col("close"))).alias(
            "later_close"
        ),
    )
    return_pct = percent_change(col("base_close"), col("later_close"))
    is_hit = when(col("signal") == BUY, return_pct > 0).when(
        col("signal") == SELL, return_pct < 0
    )
    return signal_closes.withColumns({"return_pct": return_pct, "hit": is_hit})
