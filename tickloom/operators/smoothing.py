"""Exponentially weighted moving averages (EWMA) implemented with window functions.

The recurrence is y[0] = x[0], then y[t] = d * y[t-1] + (1 - d) * x[t] for a decay factor d. A window function cannot
reference its own previous output, but the recurrence unrolls to a cumulative sum:

    y[t] = d**t * sum(w[i] * x[i] / d**i for i <= t)        with w[0] = 1 and every other w[i] = 1 - d

Because 1 / d**i eventually overflows, each series is split into blocks, typically of a few thousand rows. The sum
restarts in each block, and the final sums of the preceding blocks are folded into the block's initial average.

This has linear cost, needs one shuffle, runs entirely in the JVM, and spills to disk like any other window.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Maximum scale factor within a block. Leaves about 100 orders of magnitude of a double's range for the data.
_MAX_SCALE = 1e200


class AverageSpec(NamedTuple):
    """An input column, which must not contain nulls, and its smoothing factor (the weight of the latest value)."""

    column: str
    weight: float


def with_recursive_averages(
    df: DataFrame,
    specs: Mapping[str, AverageSpec],
    time_column: str,
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Add one EWMA column per entry in `specs`, all computed in the same pass over each series."""
    if not all(0 < spec.weight < 1 for spec in specs.values()):
        raise ValueError("weights must lie strictly between 0 and 1")
    fastest_decay = 1 - max(spec.weight for spec in specs.values())
    block_size = int(math.log(_MAX_SCALE) / -math.log(fastest_decay))

    keys_sql = ", ".join(f"`{key}`" for key in keys)
    block_window = f"PARTITION BY {keys_sql}, _block ORDER BY _step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    preceding_window = f"PARTITION BY {keys_sql} ORDER BY _block, _step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    sum_columns, average_columns = {}, {}
    for name, (column, weight) in specs.items():
        decay, block_sum = 1 - weight, f"`_sum_{name}`"
        scale = f"pow({decay}D, _step)"
        term = f"IF(_row = 0, 1, {weight}D) * `{column}`"
        block_totals = f"collect_list(IF(_step = {block_size - 1}, {block_sum}, NULL)) OVER ({preceding_window})"
        initial_average = f"aggregate({block_totals}, 0D, (carried, closing) -> carried * {decay**block_size}D + closing)"
        sum_columns[f"_sum_{name}"] = expr(
            f"{scale} * sum({term} / {scale}) OVER ({block_window})"
        )
        average_columns[name] = expr(
            f"{block_sum} + {decay}D * {scale} * {initial_average}"
        )

    return (
        df.withColumn(
            "_row",
            expr(
                f"row_number() OVER (PARTITION BY {keys_sql} ORDER BY `{time_column}`) - 1"
            ),
        )
        .withColumns(
            {
                "_block": expr(f"_row DIV {block_size}"),
                "_step": expr(f"_row % {block_size}"),
            }
        )
        .withColumns(sum_columns)
        .withColumns(average_columns)
        .drop("_row", "_block", "_step", *sum_columns)
    )
