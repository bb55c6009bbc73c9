"""Feature engineering for the classifier, shared by training, batch scoring and stream scoring."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    expr,
    lag,
    rint,
    stddev_samp,
    try_divide,
)

from tickloom.operators.filters import Tickers, filter_by_tickers
from tickloom.operators.ordering import series_window, top_n_per_key

# Feature columns in vector order, and neutral defaults for features left undefined by a short or all-zero history.
FEATURES = (
    "rsi_normalized",
    "volume_ratio",
    "price_vs_ma10",
    "volatility",
    "rsi_momentum",
)
FEATURE_DEFAULTS = {
    "volume_ratio": 1.0,
    "price_vs_ma10": 1.0,
    "volatility": 0.02,
    "rsi_momentum": 0.0,
}

# Number of preceding weeks in each rolling window.
SHORT_WINDOW_WEEKS = 4
LONG_WINDOW_WEEKS = 10

CustomFeatures = Mapping[str, str] | None


def compute_weekly_features(
    weekly: DataFrame, custom: CustomFeatures = None
) -> DataFrame:
    """Return the weeks that can be scored, with the standard and any `custom` features added as doubles.

    Weeks with a null RSI are dropped before windowing. Window frames cover preceding rows only and may be partial.
    Weeks with a null volume ratio, such as a ticker's first, are dropped afterwards, so later frames include them.

    `custom` maps new column names to SQL expressions over the weekly columns; see `preceding_weeks_window_sql`.
    """
    conflicts = set(custom or ()) & {*FEATURES, *weekly.columns}
    if conflicts:
        raise ValueError(
            f"custom features may not replace existing columns: {sorted(conflicts)}"
        )

    window = series_window()
    short_window = window.rowsBetween(-SHORT_WINDOW_WEEKS, -1)
    long_window = window.rowsBetween(-LONG_WINDOW_WEEKS, -1)
    # Whole cents sum exactly as doubles, whereas averaging the decimal column keeps only six decimal places.
    close_cents = rint(col("close").cast("double") * 100)
    features = {
        "rsi_normalized": col("rsi").cast("double") / 100,
        "volume_ratio": try_divide("volume", avg("volume").over(short_window)),
        "price_vs_ma10": try_divide(close_cents, avg(close_cents).over(long_window)),
        "volatility": try_divide(
            stddev_samp(close_cents).over(short_window),
            avg(close_cents).over(short_window),
        ),
        "rsi_momentum": (col("rsi") - lag("rsi").over(window)).cast("double"),
        **{
            name: expr(expression).cast("double")
            for name, expression in (custom or {}).items()
        },
    }
    return (
        weekly.filter(col("rsi").isNotNull())
        .withColumns(features)
        .filter(col("volume_ratio").isNotNull())
        .fillna(FEATURE_DEFAULTS)
    )


def compute_latest_features(
    weekly: DataFrame,
    tickers: Tickers = None,
    weeks: int | None = 1,
    custom: CustomFeatures = None,
) -> DataFrame:
    """Compute features over the full history and return each ticker's latest `weeks` scorable rows (all if None)."""
    features = compute_weekly_features(filter_by_tickers(weekly, tickers), custom)
    if weeks is None:
        return features
    return top_n_per_key(
        features, ["ticker"], [desc("week_start")], weeks, "_age"
    ).drop("_age")


def preceding_weeks_window_sql(num_weeks: int) -> str:
    """Build the SQL window clause for up to `num_weeks` preceding weeks. It reuses the standard features' sort."""
    return f"OVER (PARTITION BY ticker ORDER BY week_start ROWS BETWEEN {num_weeks} PRECEDING AND 1 PRECEDING)"
