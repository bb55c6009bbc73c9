"""Validate rows against a table's type, length, not-null and unique key constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, length, lit, when

from tickloom.functions.numbers import fits_in_type, to_exact_numeric
from tickloom.tables import PRICE_COLUMNS, Field, TableSpec

REJECT_REASON = "reject_reason"


def with_reject_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `reject_reason`: the name of the first table column that fails validation, or null for a valid row.

    The four price columns share the reason 'price'. Values are not cast, so rejected rows can be stored as received.
    """
    source_types = dict(df.dtypes)
    reasons = [
        when(
            _violates_constraints(field, source_types[field.name]),
            "price" if field.name in PRICE_COLUMNS else field.name,
        )
        for field in spec.fields
        if field.name in source_types
    ]
    return df.withColumn(REJECT_REASON, coalesce(*reasons))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the `reject_reason` column."""
    return validated_df.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their reject reason."""
    return validated_df.filter(col(REJECT_REASON).isNotNull())


def to_stored_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the columns that `df` shares with the table to its types. NaN and values that do not fit become null."""
    source_types = dict(df.dtypes)
    casts = {}
    for field in (*spec.fields, *spec.provenance):
        if field.name in source_types and source_types[field.name] != field.type:
            value = col(field.name)
            is_double = source_types[field.name] == "double"
            casts[field.name] = (
                to_exact_numeric(value, field.type)
                if is_double
                else value.try_cast(field.type)
            )
    return df.withColumns(casts)


def find_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key values that occur more than once, with their `count` and a reject reason."""
    duplicates = df.groupBy(*spec.key).count().filter(col("count") > 1)
    return duplicates.withColumn(REJECT_REASON, lit("repeated_key"))


def _violates_constraints(field: Field, source_type: str) -> Column:
    value = col(field.name)
    is_missing = (
        value.isNull() | isnan(value) if source_type == "double" else value.isNull()
    )
    if field.width is not None:
        is_valid = length(value) <= field.width
    elif source_type == field.type:
        is_valid = lit(True)
    elif source_type == "double":
        is_valid = fits_in_type(value, field.type)
    else:
        is_valid = value.try_cast(field.type).isNotNull()
    return when(is_missing, field.required).otherwise(~is_valid)
