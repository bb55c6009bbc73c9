from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import SYLLABLES, count_rows_by, make_corpus, generate_text
from tickloom.llm.language import (
    fit_language_identifier,
    identify_language,
    filter_by_language_score,
    viterbi,
)
from tickloom.llm.plans import language_predictions, read_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text((n, lang), 200, lang), lang)
        for n in range(10)
        for lang in SYLLABLES
    ]
    return fit_language_identifier(
        make_corpus(
            spark,
            [*rows, (None, None, "en"), (1, generate_text(1), None)],
            LABELLED_SCHEMA,
        )
    )


def test_viterbi_matches_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, (60, 3))
    bounds = np.cumsum([0, 0, 7, 1, 6, 0, 7, 5, 2, 7, 7, 4, 7, 7])
    states = viterbi(scores, bounds, 1.5)
    for start, stop in pairwise(bounds):
        paths = product(range(3), repeat=stop - start)
        path_scores = {
            p: sum(scores[range(start, stop), p]) - 1.5 * np.count_nonzero(np.diff(p))
            for p in paths
        }
        assert tuple(states[start:stop]) == max(path_scores, key=path_scores.get)


def test_segments_mixed_text_without_splitting_on_single_foreign_word(spark, model):
    english = f"{generate_text('a', 30)} schungkeit {generate_text('b', 30)}"
    segments = [
        (english, "en"),
        (generate_text("c", 20, "de").title(), "de"),
        (generate_text("d", 1, "ru"), "ru"),
        ("漢字", "und"),
    ]
    text = "😀 " + " 12 ".join(segment for segment, _ in segments)
    (row,) = identify_language(make_corpus(spark, [(1, text)]), model).collect()
    assert [(text[start:end], lang) for start, end, lang in row.spans] == segments
    assert row.lang_pred == "en" and 0.6 < row.score < 0.8


def test_labels_and_filters_edge_case_rows(spark, model):
    german = generate_text(1, 50, "de")
    long_text = f"{generate_text(2, 40_000)} {generate_text(3, 60_000, 'ru')}"
    rows = [
        (1, german),
        (1, german),
        (None, generate_text(4)),
        (2, None),
        (3, ""),
        (4, "12 ?! ́"),
    ]
    docs = make_corpus(spark, [*rows, (5, "漢字"), (6, long_text)])
    assert count_rows_by(
        identify_language(docs, model), "doc_id", "lang_pred", "score > 0"
    ) == {
        (1, "de", True): 2,
        (None, "en", True): 1,
        **{(doc_id, "und", False): 1 for doc_id in (2, 3, 4)},
        (5, "en", False): 1,
        (6, "ru", True): 1,
    }
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and count_rows_by(
        filtered_df, "doc_id"
    ) == {(1,): 2, (None,): 1, (6,): 1}
    assert count_rows_by(
        identify_language(make_corpus(spark, [(1, None)]), model), "lang_pred", "score"
    ) == {("und", 0.0): 1}


def test_unlabelled_corpus_predicts_und_and_drops_only_text_without_letters(spark):
    docs = make_corpus(spark, [(1, "abc", None), (2, "12", None)], LABELLED_SCHEMA)
    empty_df = make_corpus(spark, [], LABELLED_SCHEMA)
    model = fit_language_identifier(docs)
    assert count_rows_by(identify_language(docs, model), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert count_rows_by(filter_by_language_score(docs, model), "doc_id") == {(1,): 1}
    assert (
        identify_language(empty_df, fit_language_identifier(empty_df)).collect() == []
    )


def test_learns_rare_languages_among_hundreds_of_labels(spark):
    # The numbered language labels are synthetic.
    common_rows = [(n, generate_text(n, 20), f"x{n // 2}") for n in range(420)]
    rare_rows = [
        (-1, generate_text(1, 200, "ru"), "ru"),
        (-2, generate_text(2, 200, "de"), "de"),
    ]
    model = fit_language_identifier(
        make_corpus(spark, common_rows + rare_rows, LABELLED_SCHEMA)
    )
    held_out_df = make_corpus(
        spark, [(1, generate_text(3, 50, "ru")), (2, generate_text(4, 50, "de"))]
    )
    assert len(model.languages) == 212
    assert count_rows_by(
        identify_language(held_out_df, model), "doc_id", "lang_pred"
    ) == {(1, "ru"): 1, (2, "de"): 1}
    assert filter_by_language_score(held_out_df, model).count() == 2


def test_held_out_accuracy(spark, medium_data):
    predictions = language_predictions(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    match_counts = count_rows_by(predictions.filter("held_out"), "lang = lang_pred")
    assert match_counts[True,] >= 0.98 * match_counts.total() > 100
