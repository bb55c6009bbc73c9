"""Read daily bars from downloaded JSON arrays, and read and write JSON Lines exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, forall, get, isnotnull, lit, posexplode

from tickloom.errors import NoDataError
from tickloom.functions.dates import parse_leading_date
from tickloom.functions.numbers import parse_number, parse_integer
from tickloom.functions.payloads import json_string, parse_strict_json
from tickloom.operators.conform import REJECT_REASON
from tickloom.sources.text_files import read_whole_files
from tickloom.store.folders import UNPARTITIONED, WriteMode, OutputFolder
from tickloom.tables import BAR_COLUMNS, MARKET_DATA, PRICE_COLUMNS, to_ddl

_EXPORT_SCHEMA = to_ddl(
    tuple(field for field in MARKET_DATA.fields if field.name in BAR_COLUMNS)
)


def parse_batches(batches: DataFrame) -> DataFrame:
    """Parse each distinct batch into one typed row per JSON object. Truncated batches are skipped entirely."""
    deduplicated = batches.select("batch_id", "payload").distinct()
    record = col("record")
    return deduplicated.select(
        "batch_id", posexplode(_parse_records(BAR_COLUMNS)).alias("index", "record")
    ).select(
        "batch_id",
        (col("index") + 1).alias("position"),
        json_string(record["ticker"]).alias("ticker"),
        parse_leading_date(record["date"]).alias("date"),
        *(parse_number(record[name]).alias(name) for name in PRICE_COLUMNS),
        parse_integer(record["volume"]).alias("volume"),
    )


def find_unreadable_batches(batches: DataFrame) -> DataFrame:
    """Return distinct batches whose payload is not a complete JSON array of objects, with a reject reason."""
    # Payload validity does not depend on the requested fields, so parse only one for speed.
    unreadable = (
        batches.filter(_parse_records(["ticker"]).isNull())
        .select("batch_id", "payload")
        .distinct()
    )
    return unreadable.withColumn(REJECT_REASON, lit("unreadable_payload"))


def read_json_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read `.json` files containing one array each as batches. Modification time determines arrival order."""
    return (
        read_whole_files(spark, input_dir, "json")
        .select("arrival", "text")
        .toDF("batch_id", "payload")
    )


def export_bars(bars: DataFrame, export_dir: str) -> str:
    """Write bars as JSON Lines with ISO dates, and return the output path.

    Each export is written to its own subdirectory of `export_dir`, and replaces the previous one only when complete.
    """
    exports = OutputFolder(bars.sparkSession, export_dir)
    exports.write(
        exports.latest(), WriteMode.OVERWRITE, bars.select(*BAR_COLUMNS).write.json
    )
    return _get_current_export_path(exports)


def read_exported_bars(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read bars from the latest complete export in `export_dir`. Malformed records raise instead of becoming null."""
    return spark.read.json(
        _get_current_export_path(OutputFolder(spark, export_dir)),
        _EXPORT_SCHEMA,
        mode="FAILFAST",
    )


def _get_current_export_path(exports: OutputFolder) -> str:
    parts = exports.latest().parts
    if not parts:
        raise NoDataError(f"{exports.path} holds no complete export")
    return f"{exports.path}/{parts[UNPARTITIONED][0]}"


def _parse_records(fields: Sequence[str]) -> Column:
    """Parse `payload` as an array of objects, returning null if it is malformed or contains anything else.

    Fields are read as strings and cast later, so an invalid field does not affect the others. The ticker is
    read as a variant, because a string field would accept any JSON value.
    """
    record_schema = ",".join(
        f"{name}:{'variant' if name == 'ticker' else 'string'}" for name in fields
    )
    # Wrap the parsed value in an array so it can be validated and returned without being parsed twice.
    parsed = array(parse_strict_json("payload", f"array<struct<{record_schema}>>"))
    return get(F.filter(parsed, lambda records: forall(records, isnotnull)), 0)
