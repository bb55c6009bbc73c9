"""Data quality reports on quote completeness and validity."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
    xxhash64,
)

from tickloom.functions.dates import week_ending, weekdays_between
from tickloom.functions.numbers import finite_or_null, fits_in_type, to_exact_numeric
from tickloom.operators.conform import REJECT_REASON, with_reject_reason
from tickloom.operators.ordering import (
    SLICE,
    last_per_key,
    series_window,
    with_hot_key_slices,
    with_order_slices,
)
from tickloom.sources.json_records import parse_batches, find_unreadable_batches
from tickloom.sources.quotes import ARRIVAL_ORDER
from tickloom.sources.vendor_csv import parse_downloads, find_rejected_downloads
from tickloom.tables import (
    MARKET_DATA,
    OHLCV,
    PRICE,
    PRICE_COLUMNS,
    QUOTE_FEED,
    RECORD_BATCHES,
    RSI_WEEKLY,
    VENDOR_FILES,
    WEEKLY_UPDATES,
)

_BAR_KEY = ["ticker", "date"]
_DELIVERY_COLUMNS = ["quote_id", "close", "fetched_on"]

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14

_DELIVERIES_PER_TASK = 500_000


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Find gaps in each ticker's history, measured in weekdays and whole weeks. Holidays count as missing."""
    prev_date = lag("date").over(series_window("date"))
    date_pairs = bars.select(
        "ticker", prev_date.alias("prev_date"), col("date").alias("next_date")
    )
    weeks_apart = (
        datediff(week_ending("next_date"), week_ending("prev_date")) / 7
    ).cast("int")
    gaps = date_pairs.withColumns(
        {
            "missing_weekdays": weekdays_between("prev_date", "next_date"),
            "empty_weeks": greatest(weeks_apart - 1, lit(0)),
        }
    )
    return gaps.filter(col("missing_weekdays") > 0)


def bar_anomalies(bars: DataFrame, jump_factor: float = 1.8) -> DataFrame:
    """Return one row per bar and `anomaly` for values that fit the schema but fail sanity checks.

    A close that rises or falls by a factor of at least `jump_factor` usually indicates a stock split that the
    source did not adjust for. This pushes RSI to an extreme for months.
    """
    close = col("close")
    prev_close = col("prev_close")
    low, high = col("low"), col("high")
    min_close = least(close, prev_close)
    max_close = greatest(close, prev_close)
    checks = {
        "price_not_positive": least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low)
        & ~(col("open").between(low, high) & close.between(low, high)),
        "negative_volume": col("volume") < 0,
        "suspected_split": (min_close > 0)
        & (max_close >= min_close * Decimal(str(jump_factor))),
    }
    with_prev_close = bars.withColumn(
        "prev_close", lag("close").over(series_window("date"))
    )
    anomaly = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    ).alias("anomaly")
    return with_prev_close.select(
        "ticker", "date", anomaly, "prev_close", *OHLCV
    ).filter(col("anomaly").isNotNull())


def quote_revisions(feed: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Count the revisions to each bar's close and the days from the bar's date until its final close arrived.

    A bar can have any number of deliveries. To avoid skew, they are aggregated within slices of the arrival order,
    and the partial aggregates are then merged in order. Only hot keys are sliced, unless `num_slices` sets a slice
    count for all bars.

    The partition count is based on the row count. Deliveries compress so well that partitions sized by shuffle
    bytes would need many times that much memory to sort and aggregate.
    """
    num_partitions = max(
        feed.sparkSession.sparkContext.defaultParallelism,
        feed.count() // _DELIVERIES_PER_TASK,
    )
    valid = feed.dropna(subset=_BAR_KEY).filter(
        finite_or_null(col("close")).isNotNull()
    )
    deliveries = valid.select(
        *_BAR_KEY,
        "quote_id",
        "close",
        col("fetched_at").cast("date").alias("fetched_on"),
    )
    if num_slices:
        deliveries = with_order_slices(deliveries, col("quote_id"), num_slices)
    else:
        deliveries = with_hot_key_slices(deliveries, _BAR_KEY, col("quote_id"))

    # The hash column avoids an extra shuffle: without hot keys, Spark drops the constant slice from the window keys.
    partitioned = deliveries.withColumn("_place", F.hash(*_BAR_KEY, SLICE)).repartition(
        num_partitions, "_place"
    )
    slice_window = Window.partitionBy("_place", *_BAR_KEY, SLICE).orderBy(
        *_DELIVERY_COLUMNS
    )
    flags = {
        "repeated": struct(*_DELIVERY_COLUMNS).eqNullSafe(
            lag(struct(*_DELIVERY_COLUMNS)).over(slice_window)
        ),
        "revised": col("close") != lag("close").over(slice_window),
    }
    slice_stats = (
        partitioned.withColumns(flags)
        .groupBy("_place", *_BAR_KEY, SLICE)
        .agg(
            count_if(~col("repeated")).alias("deliveries"),
            count_if("revised").alias("revisions"),
            min_by("close", "quote_id").alias("first_close"),
            max_by("close", "quote_id").alias("last_close"),
            min_by("fetched_on", "quote_id").alias("opened_on"),
            max_by("fetched_on", when(col("revised"), col("quote_id"))).alias(
                "revised_on"
            ),
        )
    )

    # Null for a bar's first slice, whose first delivery sets the close but is not a revision.
    revised_at_boundary = col("first_close") != lag("last_close").over(
        Window.partitionBy(*_BAR_KEY).orderBy(SLICE)
    )
    changed_on = coalesce(
        "revised_on", when(coalesce("opens_revised", lit(True)), col("opened_on"))
    )
    return (
        slice_stats.repartition(num_partitions, *_BAR_KEY)
        .withColumn("opens_revised", revised_at_boundary)
        .groupBy(*_BAR_KEY)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            (F.sum("revisions") + count_if("opens_revised")).alias("revisions"),
            min_by("first_close", SLICE).alias("first_close"),
            max_by("last_close", SLICE).alias("last_close"),
            datediff(
                max_by(changed_on, when(changed_on.isNotNull(), col(SLICE))), "date"
            ).alias("settled_days"),
        )
    )


def reconcile_closes(csv_quotes: DataFrame, feed_quotes: DataFrame) -> DataFrame:
    """Compare each bar's latest CSV close with its latest feed close, both cast to the stored price type."""

    def get_latest_closes(quotes: DataFrame, alias: str) -> DataFrame:
        valid = quotes.dropna(subset=_BAR_KEY).filter(fits_in_type(col("close"), PRICE))
        return last_per_key(valid, _BAR_KEY, ARRIVAL_ORDER).select(
            *_BAR_KEY, to_exact_numeric(col("close"), PRICE).alias(alias)
        )

    joined = get_latest_closes(csv_quotes, "csv_close").join(
        get_latest_closes(feed_quotes, "feed_close"), _BAR_KEY, "left"
    )
    outcome = when(col("feed_close").isNull(), "csv_only").when(
        col("feed_close") == col("csv_close"), "equal"
    )
    return joined.withColumn("outcome", outcome.otherwise("differs"))


def input_rejects(
    feed: DataFrame, downloads: DataFrame, batches: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count the files and records a full load would quarantine, by raw input and reason. Nothing is written."""
    validation_results = {
        (QUOTE_FEED, "record"): with_reject_reason(feed, MARKET_DATA),
        (VENDOR_FILES, "file"): find_rejected_downloads(downloads),
        (VENDOR_FILES, "record"): with_reject_reason(
            parse_downloads(downloads), MARKET_DATA
        ),
        (RECORD_BATCHES, "file"): find_unreadable_batches(batches),
        (RECORD_BATCHES, "record"): with_reject_reason(
            parse_batches(batches), MARKET_DATA
        ),
        (WEEKLY_UPDATES, "record"): with_reject_reason(updates, RSI_WEEKLY),
    }
    tagged = (
        df.select(lit(spec.name), lit(unit), REJECT_REASON)
        for (spec, unit), df in validation_results.items()
    )
    reasons = reduce(DataFrame.union, tagged).toDF("input", "unit", "reason")
    # Drop valid rows after aggregating. An earlier filter would be pushed down and parse each field again.
    return (
        reasons.groupBy(*reasons.columns)
        .agg(count("reason").alias("rejects"))
        .filter(col("rejects") > 0)
    )


def feed_summary(feed: DataFrame) -> DataFrame:
    """Count deliveries and approximate distinct tickers and bars, per arrival month and overall ('all').

    The total merges the monthly HyperLogLog sketches, so the feed is read once and only sketches are shuffled.
    """
    key_hashes = {"tickers": xxhash64("ticker"), "bars": xxhash64(*_BAR_KEY)}
    monthly_sketches = (
        feed.dropna(subset=_BAR_KEY)
        .groupBy(trunc(col("fetched_at").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("deliveries"),
            *(
                hll_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period", explode(array(date_format("month", "yyyy-MM"), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )
