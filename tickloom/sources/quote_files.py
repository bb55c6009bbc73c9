"""Read the primary feed's Parquet landing folder, skipping files corrupted by failed downloads."""

from collections.abc import Iterable, Iterator, Mapping
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.dates import ALL_DAYS, DateRange
from tickloom.operators.conform import REJECT_REASON
from tickloom.operators.filters import Tickers, filter_skewed_by_tickers
from tickloom.session import add_library_to_worker_path, new_scratch_path
from tickloom.tables import BAR_COLUMNS, QUOTE_FEED, to_ddl

EMPTY, UNREADABLE = "empty", "unreadable"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DECODED_SCHEMA = f"{QUOTE_FEED.schema}, path string, {REJECT_REASON} string"


class LandedQuotes(NamedTuple):
    """Feed records read from a landing folder, plus the `path` and reject reason of each skipped file."""

    feed: DataFrame
    skipped: DataFrame


def read_landed_quotes(
    spark: SparkSession,
    folder: str,
    date_range: DateRange = ALL_DAYS,
    tickers: Tickers = None,
) -> LandedQuotes:
    """Read the feed records in a date range. Empty or even partially corrupt files are skipped entirely.

    Partition directories such as `date=2022-01-03` or `ticker=AAA` supply that column and enable partition pruning.
    `tickers` only prunes partitions; it does not filter rows within the files that are read. Columns are matched by
    name case-insensitively (`Close` matches `close`) and cast to the feed schema, so volumes may be integers.

    On a corrupt page, Spark's Parquet reader can only fail or keep the preceding rows. Each file is therefore read as
    binary, up to Spark's 2 GB limit, and decoded in the task. A failed fetch is retried and never treated as
    corruption.
    """
    files = _read_binary_files(spark, folder)
    listed_files = _list_file_paths(files)
    if "date" in files.columns:
        files = files.where(date_range.covers("date"))
        partition_date = regexp_extract("path", r"(?i).*/date=([^/]+)/", 1).try_cast(
            "date"
        )
        listed_files = listed_files.withColumn("date", partition_date).where(
            date_range.covers("date")
        )
    # Spark lists zero-byte files but returns no rows for them.
    empty_files = listed_files.join(files.select("path"), "path", "left_anti").select(
        "path", lit(EMPTY)
    )
    if "ticker" in files.columns:
        files = filter_skewed_by_tickers(files, tickers)

    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in zip(*batch.columns):
                yield from _decode_file(
                    dict(zip(batch.column_names, file)), date_range, schema
                )

    add_library_to_worker_path(spark)
    staging_path = new_scratch_path(spark, "landed")
    files.mapInArrow(decode_batches, _DECODED_SCHEMA).write.parquet(staging_path)
    decoded = spark.read.schema(_DECODED_SCHEMA).parquet(staging_path)
    is_quote = col(REJECT_REASON).isNull()
    skipped_files = (
        decoded.where(~is_quote).select("path", REJECT_REASON).union(empty_files)
    )
    return LandedQuotes(
        decoded.where(is_quote).select(*QUOTE_FEED.columns), skipped_files
    )


def scan_quotes(
    feed: DataFrame, tickers: Tickers = None, date_range: DateRange = ALL_DAYS
) -> DataFrame:
    """Return the raw bars for the given tickers and date range, without validation or deduplication."""
    return filter_skewed_by_tickers(
        feed.where(date_range.covers("date")), tickers
    ).select(*BAR_COLUMNS)


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's `path` and `content`, plus any partition columns that belong to the feed schema."""
    files = spark.read.format("binaryFile").load(folder)
    partition_fields = tuple(
        field
        for field in QUOTE_FEED.fields
        if field.name in map(str.lower, files.columns)
    )
    if partition_fields:
        # Use an explicit schema: partition type inference would read the ticker 007 as the number 7.
        files = (
            spark.read.format("binaryFile")
            .schema(f"{_BINARY_FILE_SCHEMA}, {to_ddl(partition_fields)}")
            .load(folder)
        )
    return files.select(
        _normalize_path("_metadata.file_path"),
        "content",
        *(field.name for field in partition_fields),
    )


def _list_file_paths(files: DataFrame) -> DataFrame:
    """Return every `path` in Spark's existing file index, without copying the listing into Python."""
    spark = files.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toList()
    java_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).select(_normalize_path("value"))


def _decode_file(
    file: Mapping[str, pa.Scalar], date_range: DateRange, schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Decode all of a file's quotes in `date_range`, or return a single row with its path and reject reason."""

    def cast_to_schema(
        columns: Mapping[str, pa.Array], num_rows: int
    ) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(num_rows)).cast(field.type, safe=False)
            for field in schema
        ]
        return pa.record_batch(arrays, schema=schema)

    def to_quotes(batch: pa.RecordBatch) -> pa.RecordBatch:
        partition_cols = {
            name: pa.repeat(file[name], len(batch))
            for name in QUOTE_FEED.columns
            if name in file
        }
        rows = cast_to_schema(
            dict(zip(map(str.lower, batch.column_names), batch.columns))
            | partition_cols,
            len(batch),
        )
        rows.validate(full=True)
        if date_range == ALL_DAYS:
            return rows
        on_or_after_start = pc.greater_equal(rows["date"], date_range.first or date.min)
        return rows.filter(
            pc.and_(
                on_or_after_start,
                pc.less_equal(rows["date"], date_range.last or date.max),
            )
        )

    try:
        parquet = pq.ParquetFile(
            pa.BufferReader(file["content"].as_buffer()),
            page_checksum_verification=True,
        )
        feed_cols = [
            name
            for name in parquet.schema_arrow.names
            if name.lower() in QUOTE_FEED.columns
        ]
        decoded = [
            (len(batch), to_quotes(batch))
            for batch in parquet.iter_batches(columns=feed_cols, use_threads=False)
        ]
        if sum(num_rows for num_rows, _ in decoded) == parquet.metadata.num_rows > 0:
            return [rows for _, rows in decoded]
        reason = UNREADABLE if parquet.metadata.num_rows else EMPTY
    except (OSError, ValueError, pa.ArrowTypeError, pa.ArrowNotImplementedError):
        reason = UNREADABLE
    return [
        cast_to_schema(
            {"path": pa.repeat(file["path"], 1), REJECT_REASON: pa.array([reason])}, 1
        )
    ]


def _normalize_path(path_column: str) -> Column:
    """Normalize file:///x to file:/x, since the listing and the scan format an empty URI authority differently."""
    return regexp_replace(path_column, ":///", ":/").alias("path")
