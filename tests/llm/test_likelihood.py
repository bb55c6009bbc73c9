import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_matches_sql
from tests.llm.corpora import make_corpus, generate_text
from tickloom.llm import lattice as lattice_module
from tickloom.llm.lattice import PieceModel
from tickloom.llm.likelihood import score_likelihood
from tickloom.llm.plans import likelihood_scores
from tickloom.llm.plans_sql import ADD_ONE_WORD_SCORES
from tickloom.llm.tokens import tokenizer_file

WEIGHTS = {
    b" ": 9,
    b"a": 30,
    b"b": 20,
    b" a": 8,
    b"ab": 7,
    b"ba": 5,
    b"aba": 4,
    "é".encode(): 3,
    b"b a": 2,
    b"z": 0.1,
}
MODEL = PieceModel.from_weights(WEIGHTS)
PIECES = list({bytes([byte]): None for byte in range(256)} | WEIGHTS)
PIECE_PROBS = dict(zip(PIECES, np.exp(MODEL.log_probs)))
WORDS = ["a", "abab", "babaaba", "aéb", "😀"]


def segmentations(data):
    if not data:
        return [()]
    return [
        (piece, *rest)
        for piece in PIECES
        if data.startswith(piece)
        for rest in segmentations(data[len(piece) :])
    ]


def weighted_segmentations(word):
    return {
        pieces: math.prod(map(PIECE_PROBS.get, pieces))
        for pieces in segmentations(f" {word}".encode())
    }


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [math.log(sum(weighted_segmentations(word).values())) for word in WORDS]
    assert MODEL.word_log_probs(pa.array(WORDS)) == pytest.approx(expected)


def test_expected_counts_average_over_all_segmentations():
    expected = Counter()
    for weight, segmentation_probs in enumerate(map(weighted_segmentations, WORDS), 1):
        for pieces, prob in segmentation_probs.items():
            for piece in pieces:
                expected[piece] += weight * prob / sum(segmentation_probs.values())
    counts = MODEL.expected_counts(pa.array(WORDS), np.arange(1, len(WORDS) + 1))
    assert counts[:-1] == pytest.approx([expected[piece] for piece in PIECES])


@pytest.mark.parametrize("segment_bytes", [1, 2, 3, 5])
def test_results_are_independent_of_segment_size(monkeypatch, segment_bytes):
    words = pa.array(WORDS)
    weights = np.arange(1, len(WORDS) + 1)
    log_probs = MODEL.word_log_probs(words)
    counts = MODEL.expected_counts(words, weights)
    monkeypatch.setattr(lattice_module, "SEGMENT_BYTES", segment_bytes)
    assert MODEL.word_log_probs(words) == pytest.approx(log_probs)
    assert MODEL.expected_counts(words, weights) == pytest.approx(counts)


def test_long_word_includes_all_segmentations():
    # No multi-byte piece contains "z", so the log probability and the counts are linear in the number of repeats.
    repeats = 5000
    words = pa.array(["zabab" * n for n in (1, 2, repeats)])
    for once, twice, repeated in (
        MODEL.word_log_probs(words),
        [MODEL.expected_counts(words, one_hot) for one_hot in np.eye(3)],
    ):
        assert repeated == pytest.approx(
            once + (repeats - 1) * (twice - once), rel=1e-9
        )


def test_million_character_word_does_not_underflow():
    (log_prob,) = MODEL.word_log_probs(pa.array(["z" * 10**6]))
    assert log_prob == pytest.approx(
        math.log(PIECE_PROBS[b" "]) + 10**6 * math.log(PIECE_PROBS[b"z"])
    )


@pytest.mark.parametrize("broadcast_words", [3, 10**9])
def test_edge_case_scores_match_reference_for_any_broadcast_limit(
    spark, broadcast_words
):
    rows = [
        (1, "AB a\nÉ"),
        (1, "AB a\nÉ"),
        (1, "ba"),
        (None, "ab new"),
        (2, None),
        (3, " "),
        (9, "aba " * 200_000),
    ]
    tokens = [[*(text or "").replace("AB", "ab").split(), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if doc_id in (1, 2, 3)
        for token in doc_tokens
    )
    word_probs = {
        word: sum(weighted_segmentations(word).values())
        for word in set().union(*tokens)
    }
    word_probs[None] = math.exp(MODEL.log_probs[-1])
    expected = [
        (
            doc_id or 0,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in doc_tokens
            ),
            math.fsum(math.log10(word_probs[token]) for token in doc_tokens),
        )
        for (doc_id, _), doc_tokens in zip(rows, tokens)
    ]
    scored = score_likelihood(
        make_corpus(spark, rows), MODEL, col("doc_id") < 5, 0, broadcast_words
    )
    assert np.array(
        sorted(scored.drop("training").fillna(0).collect())
    ) == pytest.approx(np.array(sorted(expected)))


def test_refitting_improves_held_out_likelihood_and_favours_training_language(spark):
    prior = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    docs = make_corpus(
        spark,
        [(n, generate_text(n)) for n in range(1, 50)]
        + [(0, generate_text(0)), (-1, generate_text(0, lang="de"))],
    )
    before, after = (
        dict(
            score_likelihood(docs, prior, col("doc_id") > 0, refits)
            .select("doc_id", "score")
            .collect()
        )
        for refits in (0, 2)
    )
    assert after[0] > before[0] and after[-1] < before[-1]


def test_empty_corpus_returns_no_rows_and_empty_training_set_uses_prior(spark):
    assert score_likelihood(make_corpus(spark, []), MODEL).collect() == []
    (row,) = score_likelihood(
        make_corpus(spark, [(1, None)]), MODEL, lit(False)
    ).collect()
    assert tuple(row) == (
        1,
        False,
        1,
        0,
        0,
        0.0,
        pytest.approx(MODEL.log_probs[-1] / math.log(10)),
    )


def test_plan_matches_sql(spark, medium_data):
    scored = likelihood_scores(spark, medium_data)
    held_out = [
        row.doc_id
        for row in scored.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 7 == 2
    ]
    assert_matches_sql(
        scored.drop("score"),
        ADD_ONE_WORD_SCORES.format(held_out=f"doc_id IN {held_out}"),
        medium_data,
    )
