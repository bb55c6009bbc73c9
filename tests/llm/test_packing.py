import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import count_rows_by, make_corpus, generate_text
from tickloom.llm.packing import build_sequences, pack_documents, shortest_pack_first
from tickloom.llm.plans import packed_pieces, read_table, word_encoder
from tickloom.llm.tokens import TextEncoder, tokenizer_file

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's  é ́x\tΟΔΟΣ 's\x0b12.5",
    "a<|endoftext|>b <|startoftext|>",
    "漢字 😀\x1cz\x00",
]


def reference_token_ids(texts, encoder):
    encodings = Tokenizer.from_file(encoder.path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


def assert_valid_packing(pieces, rows, capacity):
    """Assert that each token is packed once and sequence IDs and offsets are contiguous. Return the packing efficiency."""
    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows], word_encoder())
    ):
        for start in range(0, len(ids), capacity):
            piece_tokens = ids[start : start + capacity]
            expected[
                doc_id,
                start,
                len(piece_tokens),
                zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)),
                len(ids),
            ] += 1
    assert (
        Counter(
            (p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces
        )
        == expected
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer_on_full_texts(name, by_word):
    encoder = TextEncoder(tokenizer_file(name), 1, by_word)
    ids, offsets = encoder.encode(pa.array(EDGE_CASE_TEXTS))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(EDGE_CASE_TEXTS, encoder)


def test_pieces_are_assigned_to_shortest_pack():
    patterns = shortest_pack_first({7: 2, 6: 1, 3: 2, 1: 10**12}, 10)
    assert {pattern.runs: pattern.packs for pattern in patterns} == {
        ((6, 1), (3, 1), (1, 1)): 1,
        ((7, 1), (3, 1)): 1,
        ((7, 1), (1, 3)): 1,
        ((1, 10),): 10**11 - 1,
        ((1, 6),): 1,
    }


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9)))
def test_patterns_cover_all_pieces_and_pattern_count_is_bounded(histogram):
    patterns = shortest_pack_first(histogram, 64)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used == sum(length * count for length, count in pattern.runs) <= 64
        )
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_edge_case_rows_are_packed_once_and_round_trip_through_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, generate_text(1)),
        (7, generate_text(2)),
        (8, generate_text(3, 30_000)),
    ]
    rows += [(7, generate_text(4, 9))] * 50 + [
        (n, generate_text(n, n % 40)) for n in range(100, 200)
    ]
    docs = make_corpus(spark, rows)
    encoder = word_encoder()
    packed = pack_documents(docs, encoder, 48)
    pieces = packed.collect()
    assert_valid_packing(pieces, rows, 48)
    assert Counter(pieces) == count_rows_by(
        pack_documents(docs.repartition(7), encoder, 48), "*"
    )

    sequences = {
        row.sequence_id: row
        for row in build_sequences(docs, packed, encoder, 48).collect()
    }
    for piece in pieces:
        ids = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) == piece.ids_crc32
    for _, ids, lengths in sequences.values():
        assert len(ids) == (sum(lengths) if sum(lengths).bit_count() == 1 else 48)


def test_empty_corpus_returns_no_rows(spark):
    assert pack_documents(make_corpus(spark, []), word_encoder()).collect() == []


def test_plan_packing_efficiency_exceeds_99_percent(spark, medium_data):
    rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    assert (
        assert_valid_packing(packed_pieces(spark, medium_data).collect(), rows, 2048)
        > 0.99
    )
