"""Tests for chat event replay and formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import count_rows_by, make_corpus, uses_python_worker
from tickloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    turns_to_events,
    replay_events,
    format_conversations,
)
from tickloom.llm.plans import conversation_digests

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_replay_applies_deltas_edits_regenerations_and_deletes(spark):
    event_log = [
        (0, 1, "message", "user", "helo"),
        (1, 2, "message", "assistant", None),
        (1, 3, "delta", None, "wrong"),
        (0, 4, "edit", None, "hello"),
        (1, 5, "regenerate", None, ""),
        (1, 7, "delta", None, " there"),
        (1, 6, "delta", None, "hi"),
        (1, 7, "delta", None, " there"),
        (1, 8, "delta", None, " there"),
        (1, None, "delta", None, "undated"),
        (1, 9, None, "tool", "of no kind"),
        (2, 10, "message", "user", "oops"),
        (2, 11, "delete", None, None),
        (3, 12, "delta", None, "never opened"),
        (4, 13, "edit", "user", "a"),
        (4, 13, "edit", "user", "b"),
    ]
    events = make_corpus(
        spark, [(7, turn, 0, *rest) for turn, *rest in event_log], EVENTS_SCHEMA
    )
    assert count_rows_by(
        replay_events(events), "turn", "role", "text"
    ) == dict.fromkeys(
        [
            (0, "user", "hello"),
            (1, "assistant", "hi there there"),
            (3, "", "never opened"),
            (4, "user", "b"),
        ],
        1,
    )


def test_formatted_text_and_loss_mask_match_expected(spark):
    turns = make_corpus(
        spark, [(1, 0, "user", "a\\b"), (1, 1, "assistant", "😀</s>")], TURNS_SCHEMA
    )
    formatted_df = format_conversations(turns_to_events(turns))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == r"<|start|>user<|message|>a\\b<|end|><|start|>assistant<|message|>😀<\/s><|end|>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"😀<\/s>"]
    assert not uses_python_worker(formatted_df)


@pytest.mark.parametrize(
    "template",
    [DEFAULT_TEMPLATE, ChatTemplate("[INST]", "[/INST]", "</s>", ("<<SYS>>",))],
)
def test_adversarial_text_round_trips_with_control_tokens_escaped(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        "\\",
        "<",
        "[",
        "|",
        "\n",
        "$1",
        "😀",
        "end|>",
        "/s>",
        "SYS>>",
    ]
    turns = [
        (
            rng.choice(["assistant", "user", template.role_end]),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for _ in range(200)
    ]
    events = turns_to_events(
        make_corpus(
            spark, [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
        )
    )
    text_col = col("formatted")
    parts = format_conversations(events, template, turns_per_part=64).orderBy("part")
    rows = parts.select(
        text_col,
        template.parse(text_col),
        template.masked_texts(text_col, col("loss_spans")),
    ).collect()
    assert len(rows) == 4
    assert [tuple(turn) for row in rows for turn in row[1]] == turns
    assert [text for row in rows for text in row[2]] == [
        text for role, text in turns if role == "assistant"
    ]
    full_text = "".join(row[0] for row in rows)
    assert [full_text.count(control) for control in template.controls] == [200] * 3 + [
        0
    ] * len(template.reserved)


def test_digests_handle_nulls_ties_duplicates_and_long_conversations(spark):
    long_text = "word " * 200_000
    edge_case_turns = [
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "user", None),
        (5, None, "b"),
        (None, "assistant", long_text),
    ]
    long_conversation = [(turn, "assistant", str(turn)) for turn in range(1000)]
    rows = [(None, *turn) for turn in edge_case_turns] + [
        (2, *turn) for turn in long_conversation
    ]

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            len(loss_text),
            *(hashlib.sha256(s.encode()).hexdigest() for s in (transcript, loss_text)),
        )

    digests = conversation_digests(
        turns_to_events(make_corpus(spark, rows, TURNS_SCHEMA))
    )
    actual = count_rows_by(
        digests, "conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    )
    assert actual == {
        build_expected_row(None, edge_case_turns): 1,
        build_expected_row(2, long_conversation): 1,
    }


def test_formatting_completed_turns_uses_one_shuffle(spark, capsys):
    turns = spark.range(100).selectExpr(
        "id DIV 4 AS conv_id", "id % 4 AS turn", "'user' AS role", "'hi' AS text"
    )
    format_conversations(turns_to_events(turns)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_event_log_returns_no_rows(spark):
    assert format_conversations(make_corpus(spark, [], EVENTS_SCHEMA)).collect() == []
