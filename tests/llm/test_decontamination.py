"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import pytest

from tests.llm.corpora import (
    count_rows_by,
    make_corpus,
    generate_text,
    uses_python_worker,
)
from tickloom.llm import corpus as corpus_module
from tickloom.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    flag_contamination,
)
from tickloom.llm.plans import benchmark_contamination, read_table
from tickloom.llm.sieve import bloom_filter_rows

QUESTION_TEMPLATE = "{} walks {} {} to the market and then {} walks {} {} back along the river. How far is that in all?"
QUESTION = QUESTION_TEMPLATE.format("Tom", 3, "miles", "Tom", 4, "miles")
GERMAN_ITEM = f"Große {generate_text('item', 30, 'de')}"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, GERMAN_ITEM),
    (3, "which planet has most moons"),
    (4, None),
    (5, ""),
    (6, "7+8"),
]


@pytest.fixture(scope="module")
def items(spark):
    return (
        make_corpus(spark, BENCHMARK_ITEMS, "id long, text string")
        .drop("item_id")
        .withColumnRenamed("id", "item_id")
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_flags_copies_and_consistent_variants_with_and_without_broadcast(
    spark, items, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus_module, "BROADCAST_ROWS", broadcast_rows)
    variant = QUESTION_TEMPLATE.format(
        "Maria", "1,250.5", "km", "Maria", "twelve", "km"
    )
    expected_by_passage = {
        QUESTION: (1, 0),
        variant: (1, 4),
        f"{QUESTION} {variant}": (1, 4),
        QUESTION.lower().replace(" ", "\n"): (1, 0),
        GERMAN_ITEM.upper(): (2, 0),
        " ".join(GERMAN_ITEM.split()[5:20]): (2, 0),
        "which planet has most moons?": (3, 0),
        QUESTION_TEMPLATE.format("Maria", 5, "km", "Omar", 6, "hours"): (None, 0),
        " ".join(GERMAN_ITEM.split()[5:14]): (None, 0),
        "1 + 2": (None, 0),
    }
    docs = make_corpus(
        spark,
        [
            (n, f"{generate_text(n)} {passage} {generate_text(-n)}")
            for n, passage in enumerate(expected_by_passage)
        ],
    )
    actual = count_rows_by(
        flag_contamination(docs, items),
        "doc_id",
        "contaminated",
        "item_id",
        "changed_slots",
    )
    assert actual == {
        (n, item_id is not None, item_id, changed_slots): 1
        for n, (item_id, changed_slots) in enumerate(expected_by_passage.values())
    }
    assert not uses_python_worker(find_benchmark_items(docs, items))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_items_with_few_non_slot_words_require_full_match(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus_module, "BROADCAST_ROWS", broadcast_rows)
    token_counts = {
        "Tom ran 3 miles on Monday, 5 miles on Tuesday and 7 miles on Friday. How many miles did Tom run?": 21,
        "Find the median of 12, 15, 18, 21, 24, 27, 30, 33, 36, 39 and 42.": 16,
        "Did Anna Weiß, Omar Haddad, Li Wei or Maria Costa visit New York?": 13,
        "Who wrote Pride and Prejudice?": 5,
        "define osmosis": 2,
        "17 * 23": 2,
    }
    items = spark.createDataFrame(
        list(enumerate([*token_counts, "", "?", None])), "item_id long, text string"
    )
    copies = [
        (n, convert_case(text))
        for n, text in enumerate(token_counts)
        for convert_case in (str, str.lower, str.upper)
    ]
    non_matches = [
        "Who wrote Romeo and Juliet?",
        "Find the median of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10 and 11.",
        "17 * 24",
    ]
    passages = [*copies, *((-1, text) for text in non_matches)]
    docs = make_corpus(
        spark,
        [
            (n, f"{generate_text(n)} {passage} {generate_text(-n)}")
            for n, passage in passages
        ],
    )
    actual = count_rows_by(
        find_benchmark_items(docs, items),
        "doc_id",
        "item_id",
        "matched_tokens",
        "coverage",
        "changed_slots",
    )
    assert actual == {
        (n, n, n_tokens, 1.0, 0): len({t, t.lower(), t.upper()})
        for n, (t, n_tokens) in enumerate(token_counts.items())
    }
    assert count_rows_by(drop_contaminated(docs, items), "doc_id") == {
        (-1,): len(non_matches)
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).selectExpr("id", "xxhash64(id) AS window")
    counts = count_rows_by(
        bloom_filter_rows(df, df.filter("id < 20000"), "window"), "id < 20000"
    )
    assert counts[True,] == 20_000 and counts[False,] < 100


def test_edge_case_rows_are_flagged_by_text_regardless_of_id(spark, items):
    long_text = f"{generate_text(1, 150_000)} {QUESTION}"
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (1, "ok"),
        (None, QUESTION),
        (None, "ok"),
        (2, None),
        (3, ""),
        (4, long_text),
    ]
    docs = make_corpus(spark, rows)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert count_rows_by(clean_df, "doc_id", "text") == dict.fromkeys(
        [(1, "ok"), (None, "ok"), (2, None), (3, "")], 1
    )
    assert count_rows_by(flag_contamination(docs, items), "n_items") == {
        (1,): 4,
        (0,): 4,
    }


def test_empty_tables_match_nothing(spark, items):
    assert flag_contamination(make_corpus(spark, []), items).collect() == []
    assert (
        drop_contaminated(make_corpus(spark, [(1, QUESTION)]), items.limit(0)).count()
        == 1
    )


def test_benchmark_contamination_matches_substring_search(spark, medium_data):
    passages = [
        row.text.casefold()
        for row in read_table(spark, medium_data, "benchmark").collect()
    ]
    docs = read_table(spark, medium_data, "documents").collect()
    expected_ids = {
        (doc.doc_id,) for doc in docs if any(map(doc.text.casefold().count, passages))
    }
    assert (
        expected_ids
        and set(
            count_rows_by(
                benchmark_contamination(spark, medium_data).filter("contaminated"),
                "doc_id",
            )
        )
        == expected_ids
    )
