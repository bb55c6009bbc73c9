import pytest

import corpus_pipeline
from tests.llm.corpora import count_rows_by, make_corpus, mutate_text, generate_text
from tickloom.llm.corpus import materialize
from tickloom.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def dataset(spark, tmp_path):
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_applies_and_preserves_clean_and_edge_case_rows(spark, dataset):
    clean_rows = [(n, generate_text(n), "en") for n in range(10)] + [
        (10, generate_text(10, 50_000, "de"), "de"),
        (None, generate_text(11), None),
    ]
    rejected_by_stage = {
        "language_id": [
            (20, None, "en"),
            (21, "", None),
            (22, "12 ?!", "en"),
            (23, "漢字", None),
        ],
        "near_duplicates": [
            clean_rows[0],
            (30, generate_text(1), "en"),
            (31, mutate_text(generate_text(2), 0, 1), "en"),
        ],
        "decontamination": [(40, f"{generate_text(40)} {BENCHMARK_ITEM}", "en")],
        "secret_scan": [],
    }
    # The password is a dummy test value.
    rows = [
        *clean_rows,
        (50, f"{generate_text(50)} password=made-up", "en"),
        *(row for stage_rows in rejected_by_stage.values() for row in stage_rows),
    ]
    docs = make_corpus(spark, [(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    columns = docs.columns
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, dataset), name)
        for row in rejected_by_stage[name]:
            rows.remove(row)
        assert docs.columns == columns
        assert sorted(count_rows_by(docs, "doc_id").elements(), key=str) == sorted(
            (row[:1] for row in rows), key=str
        )

    masked = f"{generate_text(50)} [SECRET]"
    assert count_rows_by(docs.filter("doc_id = 50"), "text", "n_chars") == {
        (masked, len(masked)): 1
    }
    assert set(count_rows_by(pack(spark, docs, dataset), "doc_id")) == {
        row[:1] for row in rows
    }


def test_empty_corpus_returns_no_rows(spark, dataset):
    make_corpus(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{dataset}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, dataset).collect() == []
