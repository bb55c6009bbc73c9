"""Skew-aware joins for log tables, where one key may account for a large share of the left side's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickloom.session import checkpoint_rows, get_shuffle_partitions

# Minimum target row count per salt bucket. Keys at or below this size are not salted.
MIN_HOT_ROWS = 10_000

SALT_COUNT = "_pieces"


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_hot_rows: int = MIN_HOT_ROWS
) -> DataFrame:
    """Return the hash of each hot key and the `SALT_COUNT` needed to split it into buckets of the target size.

    A key is hot if it exceeds the target: a quarter of the average shuffle partition, and at least `min_hot_rows`.
    There can be at most four hot keys per shuffle partition, so the result is safe to broadcast.
    """
    key_counts = df.groupBy(xxhash64(*keys).alias("_key")).count()
    total_rows = key_counts.agg(F.sum("count")).scalar()
    bucket_size = greatest(
        total_rows / get_shuffle_partitions(df.sparkSession) / 4, lit(min_hot_rows)
    )
    return key_counts.select(
        "_key", ceil(col("count") / bucket_size).cast("int").alias(SALT_COUNT)
    ).filter(col(SALT_COUNT) > 1)


def with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    """Add `SALT_COUNT` from the output of `find_hot_keys`, defaulting to 1 for all other keys."""
    joined_df = df.withColumn("_key", xxhash64(*keys)).join(
        broadcast(hot_keys), "_key", "left"
    )
    return joined_df.select(*df.columns, coalesce(SALT_COUNT, lit(1)).alias(SALT_COUNT))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Join `df` to a lookup table with one row per join key, salting hot keys to spread them across tasks.

    `how` is inner, left, left_semi or left_anti. Hot keys are detected first, and only their lookup rows are
    replicated. Salting affects load balance, never the result, and is skipped if Spark will broadcast the lookup.

    Adaptive query execution is not sufficient here: its skew join optimization does not apply when one side is an
    aggregate, which a lookup table nearly always is.
    """
    if (
        _will_be_broadcast(lookup)
        or (
            hot_keys := checkpoint_rows(find_hot_keys(df, keys, min_hot_rows))
        ).isEmpty()
    ):
        return df.join(lookup, list(keys), how)

    # Unlike a random salt, a hash is stable across task retries. The partition id spreads out exact duplicates.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), col(SALT_COUNT))
    salted_df = (
        with_salt_count(df, keys, hot_keys).withColumn("_salt", salt).drop(SALT_COUNT)
    )
    salt_values = explode(sequence(lit(0), col(SALT_COUNT) - 1))
    replicated_lookup = (
        with_salt_count(lookup, keys, hot_keys)
        .withColumn("_salt", salt_values)
        .drop(SALT_COUNT)
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    max_age_days: int | None = None,
) -> DataFrame:
    """Left join each row to its ticker's latest `right` row with a `right_on` date on or before `left_on`.

    Matches older than `max_age_days` are ignored. The distinct left dates are unioned with `right` and
    forward-filled over a window, which avoids a range join.
    """
    value_columns = [name for name in right.columns if name != "ticker"]
    right_values = right.select(
        "ticker", col(right_on).alias(left_on), struct(*value_columns).alias("_match")
    )
    left_keys = left.select("ticker", left_on).distinct()
    timeline = right_values.unionByName(left_keys, allowMissingColumns=True).withColumn(
        "_asked", isnull("_match")
    )

    fill_window = (
        Window.partitionBy("ticker")
        .orderBy(left_on, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = timeline.withColumn(
        "_match", last("_match", ignorenulls=True).over(fill_window)
    ).filter("_asked")
    if max_age_days is not None:
        matches = matches.filter(
            datediff(left_on, col("_match")[right_on]) <= max_age_days
        )
    return lookup_join(
        left, matches.select("ticker", left_on, "_match.*"), ["ticker", left_on], "left"
    )


def _will_be_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
