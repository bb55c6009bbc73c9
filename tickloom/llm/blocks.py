"""Utilities for running NumPy code over a corpus in size-bounded Arrow blocks, plus shared array helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.session import add_library_to_worker_path

Columns = Mapping[str, pa.Array | np.ndarray | list]

# Task memory scales with the block size or the longest text, rather than with the partition size.
BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    return np.bincount(
        offsets_to_segment_ids(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with one more element. Only the high bits are well mixed."""
    return (hashes + values) * np.uint64(0x9E3779B97F4A7C15)


def hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to 2^`bits` buckets."""
    return (
        extend_hash(hashes, hashes >> np.uint64(32)) >> np.uint64(64 - bits)
    ).astype(np.int64)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized blocks with about `max_bytes` of `text` each."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        block_ids = offsets[:-1] * round(offsets[-1] / max_bytes) // (offsets[-1] + 1)
        block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        yield from (
            batch.slice(start, stop - start)
            for start, stop in pairwise([*block_starts, batch.num_rows])
        )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It may yield any number of column mappings matching `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    _configure_worker_batches(df.sparkSession)
    if "text" in df.columns:
        df = df.withColumn("text", make_valid_utf8("text"))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (_as_batch(columns, arrow_schema) for columns in func(batches))
        # Python workers are reused, and the next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each block of `df` to produce columns matching `schema`. `text` must not be null."""
    return map_batches(
        df, lambda batches: map(func, split_into_blocks(batches)), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps non-null text to a struct matching `schema`. Other columns stay in the JVM."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)
    _configure_worker_batches(spark)

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        blocks = split_into_blocks([pa.record_batch({"text": texts})], max_bytes)
        return pa.concat_arrays(
            [
                _as_batch(func(block["text"]), arrow_schema).to_struct_array()
                for block in blocks
            ]
        )

    return lambda text: apply(make_valid_utf8(text))


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_typed_array(
        values: pa.Array | np.ndarray | list, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _configure_worker_batches(spark: SparkSession) -> None:
    """Limit the batches sent to workers to one block, since each batch is copied several times off-heap."""
    add_library_to_worker_path(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES)
