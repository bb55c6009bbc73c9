"""Pack documents into training sequences by shortest-pack-first histogram packing (Krell et al., 2021).

Packing is computed on the length histogram, whose size is bounded by the sequence length rather than the corpus size.
Each piece is then assigned a slot in the resulting patterns by its rank among pieces of the same length.
"""

import heapq
import math
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.blocks import Columns, to_list_array, map_blocks, concat_ranges
from tickloom.llm.corpus import DOC_KEY, select_keyed_texts, materialize
from tickloom.llm.tokens import TextEncoder
from tickloom.session import create_local_df

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, text_hash long, start long, length long, ids_crc32 long, doc_tokens long"

# Pieces of each length are ranked in buckets. Target this many in total, or more if they would exceed the row limit.
_RANK_BUCKETS = 4096
_RANK_BUCKET_ROWS = 1_000_000


class Pattern(NamedTuple):
    """A layout shared by `packs` sequences, each holding `used` tokens as `runs` of (piece length, piece count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, n_pieces: int, n_packs: int) -> "Pattern":
        """Return a pattern for `n_packs` sequences that adds `n_pieces` pieces of `length` tokens to this layout."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + n_pieces
        return Pattern(self.used + length * n_pieces, tuple(runs.items()), n_packs)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the shortest packs with enough capacity, creating new packs as needed."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= capacity:
                shortest = heapq.heappop(patterns)
                n_pieces = 1
                n_packs = min(remaining, shortest.packs)
                if n_packs < shortest.packs:
                    heapq.heappush(
                        patterns, shortest._replace(packs=shortest.packs - n_packs)
                    )
            else:
                shortest = Pattern(0, (), 0)
                n_pieces = min(remaining, capacity // length)
                n_packs = remaining // n_pieces
            heapq.heappush(patterns, shortest.extended(length, n_pieces, n_packs))
            remaining -= n_pieces * n_packs
    return sorted(patterns, reverse=True)


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split each document into full-length pieces and a remainder, and assign every piece a sequence and offset.

    The columns are doc_id, text_hash, start (the piece's token offset in its document), length, ids_crc32, doc_tokens,
    sequence_id and offset. Sequences are numbered from 0 and filled from offset 0 without gaps. Token ids are never
    shuffled here; `build_sequences` recomputes them. A null or empty text has only the end token. Rows with null or
    duplicate ids are each packed once. Equal lengths are ranked by hash, so the result does not depend on partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces = materialize(
        _split_documents(select_keyed_texts(docs), encoder, capacity, _PIECE_SCHEMA),
        "pieces",
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slot_schema = "slot_length long, first_rank long, packs long, per_pack long, first_sequence long, first_offset long"
    slots = create_local_df(
        docs.sparkSession,
        _assign_slots(shortest_pack_first(histogram, capacity)),
        slot_schema,
    )

    # Each length adds at most two patterns, and a pattern has under sqrt(2 * capacity) runs, so `slots` is small.
    index = col("rank") - col("first_rank")
    join_cond = (
        (col("length") == col("slot_length"))
        & (index >= 0)
        & (index < col("packs") * col("per_pack"))
    )
    return (
        _rank_pieces(pieces, histogram)
        .join(broadcast(slots), join_cond)
        .select(
            *pieces.columns,
            (col("first_sequence") + expr("(rank - first_rank) div per_pack")).alias(
                "sequence_id"
            ),
            (col("first_offset") + index % col("per_pack") * col("length")).alias(
                "offset"
            ),
        )
    )


def build_sequences(
    docs: DataFrame,
    placements: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
) -> DataFrame:
    """Build (sequence_id, input_ids, piece_lengths) rows from the placements returned by `pack_documents`.

    A sequence is padded to `capacity` unless its length is a power of two. `piece_lengths` gives the boundaries for
    attention masking.
    """
    texts = select_keyed_texts(docs).dropDuplicates(list(DOC_KEY))
    tokenized_df = _split_documents(
        texts, encoder, capacity, f"{_PIECE_SCHEMA}, ids array<int>"
    ).alias("cut")
    join_cond = [
        col(f"placed.{name}").eqNullSafe(col(f"cut.{name}"))
        for name in (*DOC_KEY, "start", "ids_crc32")
    ]
    token_ids = coalesce(
        "ids",
        raise_error(
            "the pieces were placed for other texts, another encoder or capacity"
        ),
    )
    sequences = (
        placements.alias("placed")
        .join(tokenized_df, join_cond, "left")
        .groupBy("sequence_id")
        .agg(
            sort_array(
                collect_list(struct("offset", "placed.length", token_ids.alias("ids")))
            ).alias("pieces")
        )
    )
    tokens = flatten("pieces.ids")
    pad_length = when(bit_count(size(tokens)) == 1, 0).otherwise(
        capacity - size(tokens)
    )
    return sequences.select(
        "sequence_id",
        concat(tokens, array_repeat(lit(pad_id), pad_length)).alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def _split_documents(
    texts: DataFrame, encoder: TextEncoder, capacity: int, schema: str
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    The encoder is broadcast so that workers reuse it across tasks and release it when they run unrelated work.
    """
    encoder_bc = texts.sparkSession.sparkContext.broadcast(replace(encoder))
    return map_blocks(
        texts, lambda block: _split_block(block, encoder_bc.value, capacity), schema
    )


def _split_block(block: pa.RecordBatch, encoder: TextEncoder, capacity: int) -> Columns:
    token_ids, doc_offsets = encoder.encode(block["text"])
    doc_tokens = np.diff(doc_offsets)
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = capacity * concat_ranges(0, piece_counts)
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
    return {name: block[name].take(doc_indices) for name in DOC_KEY} | {
        "start": starts,
        "length": np.diff(piece_offsets),
        "ids_crc32": [
            zlib.crc32(piece) for piece in np.split(token_ids, piece_offsets[1:-1])
        ],
        "doc_tokens": doc_tokens[doc_indices],
        "ids": to_list_array(token_ids, piece_offsets),
    }


def _assign_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot row per run in each pattern, allocating consecutive rank ranges for each piece length."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            rank = next_rank.get(length, 0)
            yield length, rank, pattern.packs, n_pieces, sequence_id, offset
            next_rank[length] = rank + pattern.packs * n_pieces
            offset += length * n_pieces
        sequence_id += pattern.packs


def _rank_pieces(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are ranked in separate hash buckets to avoid skew."""
    bucket_rows = min(_RANK_BUCKET_ROWS, sum(histogram.values()) // _RANK_BUCKETS + 1)
    bucket_counts = [
        (length, math.ceil(count / bucket_rows)) for length, count in histogram.items()
    ]
    bucket_counts = create_local_df(
        pieces.sparkSession, bucket_counts, "length long, buckets long"
    )

    # Duplicate rows would all hash to the same bucket, so aggregate them first and give them consecutive ranks.
    bucket = pmod(xxhash64(*DOC_KEY, "start"), col("buckets"))
    distinct_df = pieces.groupBy(pieces.columns).agg(F.count("*").alias("copies"))
    distinct_df = distinct_df.join(broadcast(bucket_counts), "length").withColumn(
        "bucket", bucket
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("copies").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("copies")

    sizes = distinct_df.groupBy("length", "bucket").agg(F.sum("copies").alias("copies"))
    offsets = sizes.withColumn(
        "base", count_preceding(Window.partitionBy("length").orderBy("bucket"))
    ).drop("copies")
    rank_in_bucket = count_preceding(
        Window.partitionBy("length", "bucket").orderBy(*DOC_KEY, "start")
    )
    first_rank = col("base") + col("within")
    ranked_df = distinct_df.withColumn("within", rank_in_bucket).join(
        offsets, ["length", "bucket"]
    )
    return ranked_df.withColumn(
        "rank", explode(sequence(first_rank, first_rank + col("copies") - 1))
    )
