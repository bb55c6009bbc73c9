import random
import re
from collections import Counter

import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import count_rows_by, make_corpus, mutate_text, generate_text
from tickloom.llm import corpus as corpus_module
from tickloom.llm import token_groups
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard import drop_near_duplicates, near_duplicate_classes
from tickloom.llm.plans import near_duplicate_components
from tickloom.llm.plans_sql import NEAR_DUPLICATE_COMPONENTS
from tickloom.llm.similarity import Similarity
from tickloom.session import create_local_df


def brute_force(rows, similarity):
    def get_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - similarity.width + 1, 1) if words else 0)
        return {tuple(words[start : start + similarity.width]) for start in starts}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    neighbors = [
        {j for j, b in enumerate(shingle_sets) if j != i and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        reachable = {i}
        while (
            expanded := reachable.union(*(neighbors[vertex] for vertex in reachable))
        ) != reachable:
            reachable = expanded
        component_id = min(
            (rows[vertex][0] for vertex in reachable if rows[vertex][0] is not None),
            default=None,
        )
        expected[doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])] += 1
    return expected


def make_edge_case_rows():
    base = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 60)
    long_text = generate_text("long", 30_000)
    chain = [generate_text("chain", 100)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 1))
    boundary_texts = [
        " ".join(map(str, range(n_words))) for n_words in (23, 20, 19, 16)
    ]
    texts = [
        *(mutate_text(base, n, n % 5) for n in range(120)),
        *(f"{boilerplate} {generate_text(n, n % 12 * 2)}" for n in range(60)),
        *(generate_text(n, n % 7) for n in range(60)),
        *chain,
        *boundary_texts,
        *(
            long_text,
            mutate_text(long_text, 0, 200),
            "A\tB",
            "a b",
            "É",
            "é",
            None,
            "",
            " \n",
        ),
    ]
    ids = random.Random(0).sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (None, base),
        (None, "x y"),
        (None, "x y"),
        (5000, base),
        (5000, base),
        (5000, chain[3]),
    ]


@pytest.mark.parametrize(
    ("similarity", "broadcast_rows"),
    [(Similarity(4, 85, group_sets=8), 1000), (Similarity(5, 80), 0)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, similarity, broadcast_rows
):
    monkeypatch.setattr(corpus_module, "BROADCAST_ROWS", broadcast_rows)
    rows = make_edge_case_rows()
    assert count_rows_by(
        near_duplicate_classes(make_corpus(spark, rows), similarity), "*"
    ) == brute_force(rows, similarity)


def test_deduplication_keeps_smallest_id_per_cluster(spark):
    similarity = Similarity(group_sets=8)
    rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if doc_id not in (None, 5000)
    ]
    expected = {
        (doc_id,): 1
        for doc_id, _, component_id, _ in brute_force(rows, similarity)
        if doc_id == component_id
    }
    assert (
        count_rows_by(
            drop_near_duplicates(make_corpus(spark, rows), similarity), "doc_id"
        )
        == expected
    )


def test_dense_cluster_link_counts_are_exact_without_comparing_group_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_compare = token_groups._compare

    def compare_spy(pairs, percent):
        pair_counts.append(pairs.count())
        return original_compare(pairs, percent)

    monkeypatch.setattr(token_groups, "_compare", compare_spy)
    docs = make_corpus(
        spark, [(n, mutate_text(generate_text("base", 200), n, 2)) for n in range(2000)]
    )
    clusters = near_duplicate_classes(docs, Similarity(group_sets=16))
    assert count_rows_by(clusters, "component_id", "n_links") == {(0, 1999): 2000}
    assert pair_counts == [0]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (7, text_a),
        (3, mutate_text(text_a, 0, 1)),
        (None, text_a),
        (4, text_b),
        (4, text_b),
        (4, text_c),
    ]
    docs = make_corpus(spark, [*rows, (5, None), (5, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_rows_by(deduplicated_df, "doc_id", "text") == {
        rows[1]: 1,
        (4, text_b): 1,
        (4, text_c): 1,
        (5, None): 2,
    }


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_classes(make_corpus(spark, [])).collect() == []


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(7, 6), (2000, 2000)]
    )
    components = connected_components(
        create_local_df(spark, edges, "left long, right long").repartition(8)
    )
    assert sorted(
        count_rows_by(components, "component", "vertex >= 1000").values()
    ) == [100, 101]
    assert len(count_rows_by(components, "component")) == 2


def test_near_duplicate_components_match_sql(spark, medium_data):
    assert_matches_sql(
        near_duplicate_components(spark, medium_data),
        NEAR_DUPLICATE_COMPONENTS,
        medium_data,
    )
