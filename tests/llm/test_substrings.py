from itertools import pairwise

import pytest

from tests.llm.corpora import count_rows_by, make_corpus, generate_text
from tickloom.llm.plans import deduplicated_passages, read_table
from tickloom.llm.substrings import (
    DEFAULT_CHUNKING,
    GEAR,
    find_repeated_passages,
    gear_hashes,
    remove_repeated_passages,
)


def split_chunks(data):
    return [data[start:end] for start, end in pairwise(DEFAULT_CHUNKING.cuts(data))]


def test_gear_hashes_match_rolling_recurrence():
    data = generate_text(1).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@pytest.mark.parametrize(
    "data",
    [b"x" * 999, *(generate_text(n).encode()[:n] for n in (0, 1, 17, 32, 33, 34, 500))],
    ids=len,
)
def test_chunks_cover_input_and_respect_max_size(data):
    assert b"".join(split_chunks(data)) == data
    assert all(
        0 < len(chunk) <= DEFAULT_CHUNKING.max_bytes for chunk in split_chunks(data)
    )


def test_insertion_changes_only_nearby_chunks():
    data = generate_text(2, 2000).encode()
    assert (
        len(
            set(split_chunks(data[:5000] + b"inserted" + data[5000:]))
            - set(split_chunks(data))
        )
        <= 3
    )


def test_duplicate_passages_are_removed_from_later_documents_only(spark):
    passages = [
        generate_text(("passage", n), 51, "de" if n % 2 else "en") for n in range(100)
    ]
    texts = [
        f"{generate_text(n, n % 37)} {passages[n % 100]} {generate_text(-n - 1, 40)}"
        for n in range(300)
    ]
    for row in remove_repeated_passages(make_corpus(spark, enumerate(texts))).collect():
        text = texts[row.doc_id]
        passage = passages[row.doc_id % 100]
        if row.doc_id < 100:
            assert (row.text, row.spans) == (text, [])
        else:
            ((start, end),) = row.spans
            assert row.text == text[:start] + text[end:] and set(
                row.text.split()
            ) <= set(text.split())
            assert (
                text[start:end].strip() in passage
                and row.removed_chars == end - start > len(passage) / 3
            )


def test_deduplication_handles_edge_case_rows(spark):
    first_text = generate_text(1)
    second_text = generate_text(2)
    long_text = generate_text(3, 100_000)
    unspaced_text = generate_text(4, 200, "ru").replace(" ", "")
    rows = [
        (1, first_text),
        (1, first_text),
        (1, second_text),
        (None, second_text),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, long_text),
    ]
    rows += [
        (6, unspaced_text),
        (7, "я" + unspaced_text),
        *((n, first_text) for n in range(100, 400)),
    ]
    deduplicated = remove_repeated_passages(make_corpus(spark, rows))
    actual = count_rows_by(deduplicated, "doc_id", "text")
    (remaining_prefix,) = [text for doc_id, text in actual if doc_id == 7]
    assert len(remaining_prefix) < 60 and ("я" + unspaced_text).startswith(
        remaining_prefix
    )
    expected_empty = {(n, ""): 1 for n in (None, 2, 3, 5, *range(100, 400))}
    assert (
        actual
        == {
            (1, first_text): 2,
            (1, second_text): 1,
            (4, long_text): 1,
            (6, unspaced_text): 1,
            (7, remaining_prefix): 1,
        }
        | expected_empty
    )
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_repeated_passages_match_sequential_reference(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    seen = set()
    expected = {}
    for doc in docs.orderBy("doc_id").collect():
        runs, offset = [[0, 0]], 0
        for chunk in split_chunks(doc.text.encode()):
            offset += len(chunk)
            if chunk in seen:
                runs[-1][1] = offset
            else:
                runs.append([offset, offset])
                seen.add(chunk)
        if long_runs := [
            (start, end)
            for start, end in runs
            if end - start >= DEFAULT_CHUNKING.min_run_bytes
        ]:
            expected[doc.doc_id] = long_runs
    actual = find_repeated_passages(docs.repartition(5)).collect()
    assert {row.doc_id: list(zip(row.starts, row.ends)) for row in actual} == expected
    flagged = deduplicated_passages(spark, medium_data).filter("has_repeats").collect()
    assert {row.doc_id for row in flagged} == set(expected)
