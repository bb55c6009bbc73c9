"""Tests for toxicity scoring. All insults are synthetic test data."""

import random

import numpy as np
import pytest

from tests.llm.corpora import count_rows_by, make_corpus, generate_text
from tickloom.llm.plans import read_table, toxicity_scores
from tickloom.llm.toxicity import VOCABULARY_SIZE, fit_toxicity_model, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_phrases(seed, phrases, num_words=150):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for phrase in phrases * (num_words // 50):
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_example(n):
    """Return the nth example text. Every fourth contains a toxic word or a toxic bigram of individually benign words."""
    insults = [["zorkish"], ["mud pup"]][n // 4 % 2]
    return make_text_with_phrases(n, ["mud", "pup"] if n % 4 else insults)


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [(n, make_example(0)) for n in range(1000, 1200)]
    docs = make_corpus(
        spark,
        [(n, make_example(n)) for n in range(400)]
        + duplicates
        + [(None, "x"), (500, None)],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (n, 1) for n, _ in duplicates
    ]
    return fit_toxicity_model(
        docs,
        make_corpus(
            spark,
            labels + [(None, 1), (1, None), (0, 0), (500, 1), (999, 0)],
            LABELS_SCHEMA,
        ),
    )


def test_model_learns_words_inflections_and_phrases_despite_duplicates(spark, model):
    texts = {n: make_example(n) for n in range(2000, 2080)}
    texts |= {
        4: make_text_with_phrases(1, ["ZORKERS!"]),
        8: make_text_with_phrases(2, ["zorkish"], 50_000),
    }
    predictions = count_rows_by(
        score_toxicity(make_corpus(spark, texts.items()), model),
        "doc_id",
        "score >= 0.5",
    )
    assert predictions == {(n, n % 4 == 0): 1 for n in texts}


def test_both_class_models_give_valid_distributions_for_any_context(model):
    for context in [0, 12345, *(model.bigrams[:3] // VOCABULARY_SIZE)]:
        probs = model.probabilities(
            np.full(VOCABULARY_SIZE, context), np.arange(VOCABULARY_SIZE)
        )
        assert probs.min() > 0 and probs.sum(axis=1, dtype=float) == pytest.approx(
            [1, 1], abs=1e-4
        )


def test_texts_without_letters_fall_back_to_prior(spark, model):
    scored = score_toxicity(
        make_corpus(spark, [(1, None), (1, None), (None, ""), (2, "12")]), model
    ).collect()
    assert [row.score for row in scored] == pytest.approx(
        [1 / (1 + np.exp(-model.prior_log_odds))] * 4
    )
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_model_fit_without_labels_predicts_non_toxic(spark):
    docs = make_corpus(spark, [(1, make_example(0))])
    assert count_rows_by(
        score_toxicity(
            docs, fit_toxicity_model(docs, make_corpus(spark, [], LABELS_SCHEMA))
        ),
        "score < 0.5",
    ) == {(True,): 1}


def test_held_out_accuracy(spark, medium_data):
    labeled = toxicity_scores(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    confusion = count_rows_by(labeled.filter("held_out"), "toxic", "predicted")
    assert (
        confusion[0, 0] + confusion[1, 1] >= 0.93 * confusion.total()
        and confusion[1, 1] >= confusion[1, 0]
    )
