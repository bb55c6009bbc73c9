"""Per-key ranking, deduplication and row numbering that do not require a key's rows to fit in one task."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tickloom.operators.joins import SALT_COUNT, find_hot_keys, with_salt_count
from tickloom.session import checkpoint_rows, get_shuffle_partitions

SLICE = "_slice"


def series_window(time_column: str = "week_start") -> WindowSpec:
    """Return a per-ticker window ordered by time. Use only for time series, whose size is bounded by the date range."""
    return Window.partitionBy("ticker").orderBy(time_column)


def sort_series(
    df: DataFrame, time_column: str = "week_start", newest_first: bool = False
) -> DataFrame:
    """Sort rows by ticker and then time, for display."""
    return df.orderBy("ticker", desc(time_column) if newest_first else asc(time_column))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_column`.

    Spark plans this as a window group limit on both sides of the shuffle (for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so each task shuffles at most `n` rows of a hot key.
    """
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def last_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the `by` columns. Nulls rank lowest."""
    return first_per_key(df, keys, [desc_nulls_last(name) for name in by])


def with_order_slices(
    df: DataFrame, sort_key: Column, slices: int | None = None
) -> DataFrame:
    """Add `SLICE`, the quantile bucket of the numeric `sort_key`.

    Each slice holds about one task's share of the rows, which bounds every (key, slice) group regardless of skew.
    Computing the quantiles scans one column without a shuffle. They affect only load balance, never the result.
    """
    slices = slices or get_shuffle_partitions(df.sparkSession)
    keyed_df = df.withColumn("_position", sort_key.cast("double"))
    quantiles = keyed_df.approxQuantile(
        "_position", [i / slices for i in range(1, slices + 1)], 0.25 / slices
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol=SLICE)
    return (
        bucketizer.transform(keyed_df)
        .withColumn(SLICE, col(SLICE).cast("int"))
        .drop("_position")
    )


def with_hot_key_slices(
    df: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Apply `with_order_slices` to hot keys only, using their total salt count. All other keys get slice 0."""
    hot_keys = checkpoint_rows(find_hot_keys(df, keys))
    num_slices = hot_keys.agg(F.sum(SALT_COUNT)).first()[0]
    if not num_slices:
        return df.withColumn(SLICE, lit(0))
    sliced_df = with_order_slices(
        with_salt_count(df, keys, hot_keys),
        when(col(SALT_COUNT) > 1, sort_key),
        num_slices,
    )
    return sliced_df.fillna({SLICE: 0}).drop(SALT_COUNT)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, using range partitions as slices."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        SLICE, spark_partition_id()
    )
    return with_row_number_per_key(
        checkpoint_rows(partitioned_df), [], order_by, output_column
    )


def with_row_number_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
    after: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, like `row_number`, for keys too large for one task.

    `df` must have a `SLICE` column that is non-decreasing in the sort order. Rows are numbered within each slice
    and offset by the row count of the key's preceding slices. The optional `after` has one row per key with the
    last value of `output_column` already assigned; numbering continues from there.
    """
    partition_columns = [*keys, SLICE]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_counts = df.groupBy(*partition_columns).count()
    offset = coalesce(F.sum("count").over(preceding_window), lit(0))
    if after is not None:
        slice_counts = slice_counts.join(after, list(keys), "left")
        offset += coalesce(output_column, lit(0))
    joined_df = df.join(
        slice_counts.select(*partition_columns, offset.alias("_offset")),
        partition_columns,
    )
    slice_row_number = row_number().over(
        Window.partitionBy(*partition_columns).orderBy(*order_by)
    )
    return joined_df.withColumn(output_column, col("_offset") + slice_row_number).drop(
        SLICE, "_offset"
    )
