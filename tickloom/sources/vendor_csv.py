"""Parse the fallback source: CSV downloads, one per ticker and request, stored as rows with their HTTP status.

Spark's CSV reader assumes the same column order in all files, but each download has its own header. Column indexes
are therefore resolved once per download and its lines are split directly. The vendor never quotes a field.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    when,
)

from tickloom.functions.dates import parse_date
from tickloom.functions.numbers import parse_number
from tickloom.operators.conform import REJECT_REASON, accepted, rejected
from tickloom.sources.text_files import read_whole_files
from tickloom.tables import OHLCV

# Maps each output column to the vendor's header name.
HEADERS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}

HTTP_OK = 200


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse valid downloads into one typed row per data line. Missing or malformed fields become null."""
    valid_downloads = (
        accepted(_with_reject_reason(downloads))
        .select("file_id", "ticker", "body")
        .distinct()
    )
    indexes = {
        name: (array_position("header", header) - 1).cast("int")
        for name, header in HEADERS.items()
    }
    indexed = valid_downloads.withColumn("header", _parse_header("body")).withColumns(
        indexes
    )
    lines = indexed.select(
        "file_id",
        "ticker",
        *indexes,
        posexplode(_split_lines("body")).alias("line_no", "line"),
    )
    data_lines = lines.filter(col("line_no") > 0).withColumn(
        "fields", split("line", ",")
    )
    return data_lines.select(
        "file_id",
        "line_no",
        "ticker",
        parse_date(get("fields", "date")).alias("date"),
        *(parse_number(get("fields", name)).alias(name) for name in OHLCV),
    )


def find_rejected_downloads(downloads: DataFrame) -> DataFrame:
    """Return the distinct downloads that `parse_downloads` skips, with their reject reasons."""
    return (
        rejected(_with_reject_reason(downloads))
        .select("file_id", "ticker", "http_status", REJECT_REASON)
        .distinct()
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `TICKER.csv` files as downloads, using modification time as the arrival order."""
    files = read_whole_files(spark, folder, "csv").toDF("file_id", "ticker", "body")
    return files.withColumn("http_status", lit(HTTP_OK))


def _with_reject_reason(downloads: DataFrame) -> DataFrame:
    missing_headers = array_except(lit(list(HEADERS.values())), _parse_header("body"))
    reason = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "http_status")
        .when(col("body").isNull() | ~col("body").rlike(r"\S"), "empty")
        .when(size(missing_headers) > 0, "missing_columns")
    )
    return downloads.withColumn(REJECT_REASON, reason)


def _split_lines(body_column: str) -> Column:
    return F.filter(split(body_column, r"\r?\n|\r\z"), lambda line: line.rlike(r"\S"))


def _parse_header(body_column: str) -> Column:
    """Split the first non-blank line into header names."""
    return split(regexp_extract(body_column, r"\A(?:\s*\n)?([^\r\n]*)", 1), ",")
