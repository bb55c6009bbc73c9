"""Portfolio backtest of the weekly trading signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lit,
    product,
    when,
)

from tickloom.functions.labels import BUY, is_actionable
from tickloom.operators.ordering import last_per_key, series_window


def equal_weight_backtest(weekly: DataFrame) -> DataFrame:
    """Compute weekly return, equity and drawdown for an equal-weight portfolio that follows the signals.

    The portfolio holds tickers whose latest actionable signal was BUY; the benchmark holds every ticker. Signals take
    effect from the next row to avoid look-ahead bias. Transaction costs are ignored, and weeks without positions
    return zero. Non-positive closes are excluded, and duplicate weeks are resolved by keeping the highest id.
    """
    deduplicated = last_per_key(
        weekly.filter(col("close") > 0), ["ticker", "week_start"], by=["id"]
    )
    close = col("close").cast("double")
    ticker_window = series_window()
    last_signal = last(when(is_actionable(), col("signal")), ignorenulls=True)
    ticker_returns = deduplicated.select(
        "week_start",
        (close / lag(close).over(ticker_window) - 1).alias("change"),
        (
            last_signal.over(ticker_window.rowsBetween(Window.unboundedPreceding, -1))
            == BUY
        ).alias("held"),
    )
    portfolio_returns = (
        ticker_returns.filter(col("change").isNotNull())
        .groupBy("week_start")
        .agg(
            count("*").alias("tickers"),
            count_if("held").alias("positions"),
            coalesce(avg(when(col("held"), col("change"))), lit(0.0)).alias(
                "strategy_return"
            ),
            avg("change").alias("benchmark_return"),
        )
    )

    # An unpartitioned window is safe here: one row per calendar week fits in a single task.
    running_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    equity_curves = portfolio_returns.withColumns(
        {
            f"{name}_equity": product(1 + col(f"{name}_return")).over(running_window)
            for name in ("strategy", "benchmark")
        }
    )
    peak_equity = greatest(F.max("strategy_equity").over(running_window), lit(1.0))
    return equity_curves.withColumn(
        "drawdown", 1 - col("strategy_equity") / peak_equity
    )
