"""Helpers for keying documents, materializing intermediate tables and joining results back to a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from tickloom.session import new_scratch_path

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOC_KEY = ("doc_id", "text_hash")

BROADCAST_ROWS = 500_000

# Keep row groups small: intermediate rows may contain long arrays, and a reader can load a whole row group into memory.
_ROW_GROUP_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute the `DOC_KEY` columns from a corpus."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and text."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and nest the original columns in a `row` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def join_on_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two DataFrames on `DOC_KEY`, using null-safe equality for `doc_id`."""
    right = right.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    join_condition = col("doc_id").eqNullSafe(col("found_id")) & (
        col("text_hash") == col("found_hash")
    )
    return left.join(right, join_condition, how).drop("found_id", "found_hash")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to the shared scratch directory and read it back.

    Losing an executor then only costs a re-read, downstream steps benefit from column pruning, and Spark has size
    statistics for join planning. Upstream shuffle files are cleaned up once the write completes.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` has at most `BROADCAST_ROWS` rows. Runs a count; expects a narrow, materialized table."""
    return df.count() <= BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if it passes `is_broadcastable`."""
    return broadcast(df) if is_broadcastable(df) else df


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == fold, lit(False))
