"""Deduplicate passages using content-defined chunking.

A Gear rolling hash selects chunk boundaries from nearby bytes only, so a passage is chunked the same way wherever it
appears and an insertion affects only the surrounding chunks. Chunks are deduplicated by digest, keeping the first.
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_set,
    rank,
    size,
    sort_array,
)

from tickloom.llm.blocks import Columns, map_blocks, concat_ranges
from tickloom.llm.corpus import DOC_KEY, join_on_key, select_keyed_texts, materialize

# A 16-bit Gear hash shifts each byte out after 16 steps, so its rolling window is 16 bytes.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)

# Removed spans shrink to the nearest whitespace, if there is any within this many bytes.
_MAX_WORD_BYTES = 32
_WORD_SUFFIX_PATTERN = re.compile(rb"\S{0,%d}\s" % _MAX_WORD_BYTES)


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for content-defined chunking.

    Text is split after each byte whose hash is the local minimum within `radius` bytes, and at least every `max_bytes`.
    Chunks average 2 * `radius` + 1 bytes and vary less in size than with a bit mask, so little of a passage is missed
    in the partial chunks at its ends. A run of duplicate chunks must span at least `min_run_bytes` to count as a
    repeated passage. The defaults detect passages of 250 bytes (about 40 words) and ignore common phrases.
    """

    radius: int = 16
    max_bytes: int = 96
    min_run_bytes: int = 100

    def cuts(self, data: bytes) -> np.ndarray:
        """Return the chunk boundaries of `data` as byte offsets, including 0 and its length."""
        hashes, radius = gear_hashes(data), self.radius
        n_candidates = max(len(data) - 2 * radius, 0)
        rolling_min = hashes[: n_candidates + radius + 1].copy()
        for shift in range(1, radius if n_candidates else 0):
            np.minimum(
                rolling_min, hashes[shift : shift + len(rolling_min)], out=rolling_min
            )
        candidates = hashes[radius : radius + n_candidates]
        is_local_min = (candidates < rolling_min[:n_candidates]) & (
            candidates <= rolling_min[radius + 1 :]
        )
        bounds = np.concatenate(
            [[0], np.flatnonzero(is_local_min) + radius + 1, [len(data)]]
        )
        n_chunks = -(-np.diff(bounds) // self.max_bytes)
        return np.append(
            np.repeat(bounds[:-1], n_chunks)
            + self.max_bytes * concat_ranges(0, n_chunks),
            len(data),
        )


DEFAULT_CHUNKING = ChunkingSettings()


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR[byte]` at each byte, vectorized by doubling the window four times."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << width
    return hashes


def find_repeated_passages(
    docs: DataFrame, chunking: ChunkingSettings = DEFAULT_CHUNKING
) -> DataFrame:
    """Return (doc_id, text_hash, starts, ends) for each document that repeats earlier text, as UTF-8 byte offsets.

    Occurrences are ordered by doc_id (nulls last), then text hash, then offset. Duplicate chunks within a block are
    flagged on the map side and get a shuffle key derived from their document and offset. This limits skew: a very
    common chunk sends one row per block to its task instead of one per document.
    """
    schema = "doc_id long, text_hash long, start int, length int, digest long, settled boolean"
    chunks = map_blocks(
        select_keyed_texts(docs), lambda block: _chunk_block(block, chunking), schema
    )
    digest_window = Window.partitionBy("digest", "length").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "start"
    )
    duplicates = chunks.withColumn("rank", rank().over(digest_window)).filter(
        col("settled") | (col("rank") > 1)
    )
    bounds = duplicates.groupBy(*DOC_KEY).agg(
        collect_set("start").alias("opens"),
        collect_set(col("start") + col("length")).alias("closes"),
    )

    def sorted_difference(left_col: str, right_col: str) -> Column:
        return sort_array(array_except(left_col, right_col)).alias(left_col)

    runs = arrays_zip(
        sorted_difference("opens", "closes"), sorted_difference("closes", "opens")
    )
    passages = F.filter(
        runs, lambda run: run.closes - run.opens >= chunking.min_run_bytes
    )
    matches = bounds.select(*DOC_KEY, passages.alias("passages")).filter(
        size("passages") > 0
    )
    return matches.select(
        *DOC_KEY,
        col("passages.opens").alias("starts"),
        col("passages.closes").alias("ends"),
    )


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingSettings = DEFAULT_CHUNKING
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages`, returning (doc_id, text, removed_chars, spans) per row.

    `spans` holds the (start, end) of each removal in code points of the original text. Removals respect word and
    character boundaries, and up to one chunk may remain at either end of a passage. Null texts become empty strings,
    and rows with null ids are preserved. Identical rows are treated as one document: they get the same result and are
    not deduplicated against each other.
    """
    passages = materialize(find_repeated_passages(docs, chunking), "repeated-passages")
    schema = "doc_id long, text string, removed_chars long, spans array<struct<start: int, end: int>>"
    return map_blocks(
        join_on_key(select_keyed_texts(docs), passages, "left"), _remove_spans, schema
    )


def _chunk_block(block: pa.RecordBatch, chunking: ChunkingSettings) -> Columns:
    texts = (
        pa.Table.from_batches([block])
        .group_by(list(DOC_KEY), use_threads=False)
        .aggregate([("text", "first")])
    )
    texts = texts.sort_by([(name, "ascending") for name in DOC_KEY])
    all_bounds, digests = [], []
    for data in pc.cast(texts["text_first"], pa.large_binary()).to_pylist():
        all_bounds.append(chunking.cuts(data))
        digests += [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in pairwise(all_bounds[-1].tolist())
        ]

    doc_idx = np.repeat(
        np.arange(len(all_bounds)), [len(bounds) - 1 for bounds in all_bounds]
    )
    keys = {name: texts[name].combine_chunks().take(doc_idx) for name in DOC_KEY}
    start = np.concatenate([bounds[:-1] for bounds in all_bounds])
    digest = np.array(digests, np.uint64).view(np.int64)
    is_dup = np.ones(len(digest), bool)
    is_dup[np.unique(digest, return_index=True)[1]] = False
    salted_key = (
        keys["text_hash"].to_numpy()
        + (keys["doc_id"].fill_null(0).to_numpy() << 20)
        + start
    )
    length = np.concatenate([np.diff(bounds) for bounds in all_bounds])
    return keys | {
        "start": start,
        "length": length,
        "digest": np.where(is_dup, salted_key, digest),
        "settled": is_dup,
    }


def _remove_spans(block: pa.RecordBatch) -> Columns:
    texts, all_spans = block["text"].to_pylist(), []
    for row, (starts, ends) in enumerate(
        zip(block["starts"].to_pylist(), block["ends"].to_pylist())
    ):
        spans = (
            _align_spans_to_words(texts[row].encode(), starts, ends) if starts else []
        )
        bounds = [0, *(offset for span in spans for offset in span), None]
        texts[row] = "".join(
            texts[row][start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        all_spans.append(spans)
    removed_chars = [sum(end - start for start, end in spans) for spans in all_spans]
    return {
        "doc_id": block["doc_id"],
        "text": texts,
        "removed_chars": removed_chars,
        "spans": all_spans,
    }


def _align_spans_to_words(
    data: bytes, starts: list[int], ends: list[int]
) -> list[tuple[int, int]]:
    """Shrink byte ranges to start and end after whitespace, and convert them to code point offsets."""
    byte_spans = []
    for start, end in zip(starts, ends):
        if start > 0 and (match := _WORD_SUFFIX_PATTERN.match(data, start - 1)):
            start = match.end()
        if end < len(data) and (
            match := _WORD_SUFFIX_PATTERN.match(
                data[max(end - _MAX_WORD_BYTES, 0) : end][::-1]
            )
        ):
            end -= match.end() - 1
        byte_spans.append((start, end))
    character_starts = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    return [
        (start, end)
        for start, end in np.searchsorted(character_starts, byte_spans).tolist()
        if start < end
    ]
