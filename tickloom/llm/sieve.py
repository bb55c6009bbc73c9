"""A Bloom filter built from DataFrame operations, used to prefilter a large table before a shuffle join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# The filter has a fixed size of 2^21 64-bit words, giving a false positive rate of about 1% at ten million keys.
_WORD_BITS = 21
_BITS_PER_KEY = 4


def bloom_filter_rows(df: DataFrame, keys: DataFrame, hash_col: str) -> DataFrame:
    """Keep the rows whose 64-bit hash in `hash_col` appears in `keys`, plus false positives, without shuffling `df`.

    A key's high bits select one word of the filter, and its low bits select which bits to set in that word.
    """
    word_idx = shiftrightunsigned(hash_col, 64 - _WORD_BITS)
    positions = (
        shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
