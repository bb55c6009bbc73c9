"""Array expressions shared by the operators that run entirely in the JVM."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, sequence, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than per element when a lambda in `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_array(length: Column) -> Column:
    """Return the indices 0 to `length` - 1, or an empty array if `length` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array (a cumulative sum by default).

    Doubling the stride at each step takes O(n log n), whereas repeatedly appending to an array is quadratic.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    return let(
        values,
        lambda array: aggregate(
            index_array(F.length(F.bin(size(array)))), array, scan_step
        ),
    )
