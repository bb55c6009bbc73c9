import random
from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import count_rows_by, make_corpus, uses_python_worker
from tickloom.llm.plans import quality_verdicts, read_table
from tickloom.llm.plans_sql import QUALITY_COUNTS
from tickloom.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    rate_quality,
    text_statistics,
)


def test_edge_case_statistics_match_expected_counts(spark):
    multiline_text = "a b c\n \n \na b c\n#😀\x0bx y"
    rows = [
        (1, multiline_text),
        (1, multiline_text),
        (1, "a a a a"),
        (None, "a b"),
        (2, None),
        (3, ""),
        (4, "w " * 200_000),
    ]
    docs = make_corpus(spark, rows)
    scored, _ = rate_quality(docs)
    assert count_rows_by(
        scored,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == {
        (1, 8, 11, 1, 1, 6): 2,
        (1, 4, 4, 0, 0, 4): 1,
        (None, 2, 2, 0, 0, 0): 1,
        (2, 0, 0, 0, 0, 0): 1,
        (3, 0, 0, 0, 0, 0): 1,
        (4, 200_000, 200_000, 0, 0, 200_000): 1,
    }
    assert count_rows_by(scored.filter("doc_id IN (2, 3)"), "quality") == {(0.0,): 2}
    assert not uses_python_worker(text_statistics(docs))


def test_empty_corpus_returns_no_rows(spark):
    assert rate_quality(make_corpus(spark, []))[0].collect() == []


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = [0.98, 0.9, 0.8, 0.65, 0.6]

    def sample_votes():
        true_label, wrong_label = (GOOD, BAD) if rng.random() < 0.75 else (BAD, GOOD)
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.2
                else true_label if rng.random() < a else wrong_label
            )
            for a in accuracies
        )

    model = fit_label_model(Counter(sample_votes() for _ in range(30_000)))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.posterior((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.5
    assert model.posterior((BAD, ABSTAIN, ABSTAIN, GOOD, GOOD)) < 0.5


def test_plan_matches_sql_and_agrees_with_unseen_labels(spark, medium_data):
    predictions = quality_verdicts(spark, medium_data).drop("quality")
    assert_matches_sql(predictions.drop("kept"), QUALITY_COUNTS, medium_data)
    assert predictions.filter("base_failed AND kept").isEmpty()
    labeled = predictions.filter("NOT base_failed").join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    agreement = count_rows_by(labeled, "kept = (quality = 1)")
    assert agreement[True,] >= 0.98 * agreement.total()
