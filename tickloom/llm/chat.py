"""Rebuild conversations from their event logs and render them as training text with a loss mask.

An event is (conv_id, turn, message_id, seq, kind, role, text). The first three columns form the message key, and
messages are ordered by (turn, message_id), nulls last. Events are ordered by `seq`. The event kinds are:

- `message`, `edit` and `regenerate`: replace the message text and discard earlier deltas.
- `delta`: append to the message text.
- `delete`: remove the message, unless a later `message`, `edit` or `regenerate` event restores it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tickloom.llm.expressions import prefix_scan

MESSAGE, EDIT, REGENERATE, DELTA, DELETE = KINDS = (
    "message",
    "edit",
    "regenerate",
    "delta",
    "delete",
)

TURNS_PER_PART = 256

_EARLIEST, _LATEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as `turn_start`, role, `role_end`, text and `turn_end`.

    Roles and texts are escaped by inserting a backslash after the first character of every marker and `reserved`
    string, and by doubling literal backslashes. Escaping is reversible and leaves no control string for a tokenizer
    to match.
    """

    turn_start: str = "<|start|>"
    role_end: str = "<|message|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings that must not appear inside a role or text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape the control strings and backslashes in `text`."""
        patterns = (
            f"(?<={_escape_regex(c[0])})(?={_escape_regex(c[1:])})."
            for c in self.controls
        )
        second_chars = "".join(
            sorted({_escape_regex(control[1]) for control in self.controls})
        )
        return regexp_replace(
            text, rf"(?s)(?=[\\{second_chars}])(?:\\|{'|'.join(patterns)})", r"\\$0"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (role, text) structs."""

        def parse_turn(turn: Column) -> Column:
            role = substring_index(turn, self.role_end, 1)
            text = substring_index(
                substring_index(turn, self.role_end, -1), self.turn_end, 1
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(
                split(formatted, _escape_regex(self.turn_start)), lambda _, i: i > 0
            ),
            parse_turn,
        )

    def masked_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return an array with the unescaped text of each loss span in the rendered text."""
        return transform(
            loss_spans,
            lambda s: self.unescape(substring(formatted, s.start + 1, s.end - s.start)),
        )


DEFAULT_TEMPLATE = ChatTemplate()


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to an event log with one `message` event per row.

    Rows with the same turn number, including exact duplicates, become separate messages ordered by role and text. The
    log is partitioned by conversation and part, so replaying and rendering it require no further shuffle.
    """
    part = _part_index(TURNS_PER_PART)
    window = Window.partitionBy("conv_id", part, "turn").orderBy(
        asc_nulls_last("role"), asc_nulls_last("text")
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id", part)
        .withColumns(
            {
                "message_id": row_number().over(window),
                "seq": lit(0),
                "kind": lit(MESSAGE),
            }
        )
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final state of each message as (conv_id, turn, message_id, role, text).

    The log is partitioned by message key, so long conversations are spread across tasks and superseded versions are
    dropped before the shuffle. Duplicate events are applied once, and events with an unknown or null kind are ignored.
    A null `seq` sorts first. For ties on `seq`, the greatest (kind, text) sets the message, and deltas are then
    appended in text order. The latest non-null role is used. Null roles and texts become empty strings.
    """
    return _replay_by_key(events, "conv_id", "turn", "message_id")


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay an event log and render it as (conv_id, part, formatted, loss_spans).

    Conversations are split into parts of `turns_per_part` turn numbers to limit row size. Concatenating the parts in
    order gives the full text; turns with a null number form the last part. `loss_spans` holds the (start, end) offsets
    of each `trained_role` text within the part, in code points. Null conversation ids form a single conversation,
    other columns are ignored, and an empty log produces no rows. See `replay_events` for how other nulls, ties and
    duplicates are handled.
    """
    role = template.escape(col("role"))
    text = template.escape(col("text"))
    turn = struct(
        "turn",
        col("message_id").isNull().alias("unnamed"),
        "message_id",
        concat(lit(template.turn_start), role, lit(template.role_end)).alias("header"),
        text.alias("body"),
        (col("role") == trained_role).alias("trained"),
    )
    messages = _replay_by_key(
        events.withColumn("part", _part_index(turns_per_part)),
        "conv_id",
        "part",
        "turn",
        "message_id",
    )
    parts = messages.groupBy("conv_id", "part").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def compute_loss_span(turn: Column, end_offset: Column) -> Column:
        end = end_offset - len(template.turn_end)
        return when(
            turn.trained,
            struct((end - length(turn.body)).alias("start"), end.alias("end")),
        )

    rendered = transform(
        "turns", lambda turn: concat(turn.header, turn.body, lit(template.turn_end))
    )
    end_offsets = prefix_scan(transform("rendered", lambda text: length(text)))
    return parts.withColumn("rendered", rendered).select(
        "conv_id",
        "part",
        array_join("rendered", "").alias("formatted"),
        array_compact(zip_with("turns", end_offsets, compute_loss_span)).alias(
            "loss_spans"
        ),
    )


def _replay_by_key(events: DataFrame, *keys: str) -> DataFrame:
    seq = coalesce(col("seq").cast("long"), lit(_EARLIEST)).alias("seq")
    text = coalesce("text", lit("")).alias("text")
    is_delta = col("kind") == DELTA
    message_states = (
        events.filter(col("kind").isin(*KINDS))
        .groupBy(*keys)
        .agg(
            F.max(when(~is_delta, struct(seq, "kind", text))).alias("version"),
            sort_array(collect_set(when(is_delta, struct(seq, text)))).alias("deltas"),
            F.max(when(col("role").isNotNull(), struct(seq, "role"))).alias("speaker"),
        )
    )
    active_deltas = F.filter(
        "deltas", lambda delta: delta.seq >= coalesce("version.seq", lit(_EARLIEST))
    )
    return message_states.filter(~col("version.kind").eqNullSafe(DELETE)).select(
        *keys,
        coalesce("speaker.role", lit("")).alias("role"),
        concat_ws("", "version.text", active_deltas["text"]).alias("text"),
    )


def _part_index(turns_per_part: int) -> Column:
    return coalesce(floor(col("turn") / turns_per_part), lit(_LATEST))


def _escape_regex(literal: str) -> str:
    """Return a Java regex that matches `literal` exactly."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in literal)
