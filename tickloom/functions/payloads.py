"""Helpers for parsing and serializing JSON string columns."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The key is random so that input cannot forge the end of the envelope.
_SENTINEL_KEY = uuid.uuid4().hex


def parse_strict_json(text: Column | str, data_type: str) -> Column:
    """Parse a string as `data_type`, returning null unless it is exactly one JSON value matching that schema.

    Plain `from_json` ignores trailing text and accepts a single object as a one-element array. Wrapping the input
    in an envelope prevents both: its keys only round-trip if it encloses one complete value.
    """
    envelope = concat(lit('[{"value":'), text, lit(f',"{_SENTINEL_KEY}":null}}]'))
    parsed = from_json(
        envelope, f"array<map<string,{data_type}>>", _STRICT_JSON_OPTIONS
    )
    expected_keys = lit(["value", _SENTINEL_KEY])
    return get(
        transform(
            parsed, lambda obj: when(map_keys(obj) == expected_keys, obj["value"])
        ),
        0,
    )


def json_string(variant: Column) -> Column:
    """Extract the string from a variant, returning null for any other JSON type."""
    return when(to_json(variant).startswith('"'), variant.cast("string"))


def parse_json_number_map(text: Column | str) -> Column:
    """Parse a JSON object as a map of doubles. Keys are case-sensitive, and non-numeric values become null."""
    entries = parse_strict_json(text, "map<string,variant>")
    return transform_values(entries, lambda _, value: to_json(value).try_cast("double"))


def max_map_value(map_col: Column | str) -> Column:
    """Return the maximum value in a map. For class probabilities, this is the model's confidence."""
    return array_max(map_values(map_col))


def json_object(**entries: Column) -> Column:
    """Serialize the named columns as a JSON object, including null fields."""
    return to_json(
        struct(*(value.alias(key) for key, value in entries.items())),
        {"ignoreNullFields": "false"},
    )
