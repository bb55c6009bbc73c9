"""Back-adjust closing prices for stock splits, so that a split does not appear as a price drop."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    product,
    struct,
    try_divide,
)

from tickloom.functions.dates import week_ending
from tickloom.operators.ordering import last_per_key

# Split ratios outside this range are treated as data errors.
SMALLEST_RATIO, LARGEST_RATIO = 0.001, 1000


def get_effective_splits(actions: DataFrame, as_of: date) -> DataFrame:
    """Return the latest valid (ticker, effective_date, split_ratio) record for each split effective by `as_of`."""
    valid_actions = actions.filter(
        col("ticker").isNotNull()
        & (col("effective_date") <= lit(as_of))
        & col("split_ratio").between(SMALLEST_RATIO, LARGEST_RATIO)
    )
    return last_per_key(
        valid_actions, ["ticker", "effective_date"], by=["action_id"]
    ).drop("action_id")


def compute_adjusted_weekly_closes(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each week's last `close`, its `split_factor` and `adjusted_close` (`close` / `split_factor`).

    The factor is the product of the split ratios effective after the date of the close. Splits are unioned with
    the weekly rows and the cumulative product is taken in descending date order, which avoids a range join.
    """
    weekly = bars.groupBy("ticker", week_ending("date").alias("week_start")).agg(
        F.max("date").alias("date"),
        max_by("close", struct("date", "id")).alias("close"),
    )
    timeline = weekly.unionByName(
        splits.withColumnRenamed("effective_date", "date"), allowMissingColumns=True
    )
    # A bar on the effective date is already post-split, so sort it before that split to exclude the ratio.
    descending_window = Window.partitionBy("ticker").orderBy(
        desc("date"), asc_nulls_first("split_ratio")
    )
    factor = product("split_ratio").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.select(
            "ticker",
            "week_start",
            "close",
            coalesce(factor, lit(1.0)).alias("split_factor"),
        )
        .filter(col("week_start").isNotNull())
        .withColumn(
            "adjusted_close", try_divide(col("close").cast("double"), "split_factor")
        )
    )
