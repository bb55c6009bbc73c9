"""Safe numeric casts and parsers that return null instead of raising on invalid or out-of-range values."""

import re
import sys
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, signum, try_divide, when

_DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite doubles with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def fits_in_type(value: Column, data_type: str) -> Column:
    """Check whether a double fits in `bigint` or `decimal(p,s)`. A range check is much cheaper than a cast."""
    if data_type == "bigint":
        return (value >= -(2.0**63)) & (value < 2.0**63)
    precision, scale = _precision_and_scale(data_type)
    overflow_threshold = (10**precision - Decimal("0.5")).scaleb(-scale)
    return F.abs(value) < float(overflow_threshold)


def to_exact_numeric(value: Column, data_type: str) -> Column:
    """Cast a double to decimal, rounding its printed value half up (1.005 -> 1.01), or to bigint, truncating."""
    if data_type == "bigint":
        return when(fits_in_type(value, data_type), value.try_cast(data_type))
    # Spark's cast is equivalent but goes through a string, which is twice as slow and the costliest step of a load.
    # A double's printed value is >= a rounding midpoint if and only if it is >= the double nearest that midpoint.
    precision, scale = _precision_and_scale(data_type)
    magnitude = F.abs(value)
    floored = floor(magnitude * 10**scale)
    unscaled = signum(value).cast("int") * (
        floored + (magnitude >= (floored + 0.5) / 10**scale).cast("int")
    )
    rounded = unscaled.try_cast(f"decimal({precision},0)") * Decimal(1).scaleb(-scale)
    return when(fits_in_type(value, data_type), rounded.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. A plain cast would also accept 'NaN' and '1d'."""
    return finite_or_null(when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a string as bigint, truncating toward zero. Plain integers stay exact even beyond double precision."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint")).otherwise(
        to_exact_numeric(parse_number(text), "bigint")
    )


def percent_change(old_price: Column, new_price: Column) -> Column:
    """Return the percentage change between two prices, or null if `old_price` is zero."""
    return (
        try_divide((new_price - old_price).cast("double"), old_price.cast("double"))
        * 100
    )


def _precision_and_scale(data_type: str) -> tuple[int, int]:
    """Parse a decimal type's precision and scale. Its rounding midpoints must be distinguishable as doubles."""
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type)
    if not match or int(match[1]) >= sys.float_info.dig:
        raise ValueError(f"cannot convert a double exactly to {data_type}")
    return int(match[1]), int(match[2])
