"""Detect and redact credentials. A trigram index selects the candidate documents for each rule's regex."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tickloom.llm.corpus import (
    broadcast_if_small,
    join_on_key,
    select_keyed_rows,
    materialize,
)
from tickloom.llm.expressions import let, prefix_scan
from tickloom.llm.trigrams import (
    search_postings,
    build_trigram_postings,
    build_trigram_query,
    extract_query_trigrams,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    The regex must not match the empty string. A match is dropped if its `group` has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented token and key formats.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
    SecretRule(
        "private_key",
        r"-{5}BEGIN[A-Z ]+KEY-{5}(?<=PRIVATE KEY-{5})[\w+/=\s\\]+-{5}END[A-Z ]+-{5}",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, spans) for each row, where a span is a secret's (kind, start, end) in code points, end exclusive.

    Spans are sorted by start, with ties broken by the order of `rules`. Spans of different kinds may overlap. Null or
    empty texts have no spans. Rows with null ids and duplicate rows are preserved. `postings` is a precomputed
    `build_trigram_postings` index of the same corpus; if omitted, the posting lists the rules need are built here.
    """
    scanned = _with_spans(docs.select("doc_id", "text"), rules, postings)
    return scanned.select("doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret in the `text` column with `mask`, merging overlapping or adjacent spans.

    All rows and other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """
    text, spans = col("row.text"), col("spans")

    def mask_spans(running_max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap_start = coalesce(get(running_max_ends, i - 1), lit(0))
            gap = substring(text, gap_start + 1, span.start - gap_start)
            return when((i == 0) | (span.start > gap_start), concat(gap, lit(mask)))

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, array_max(running_max_ends) + 1),
        )

    redacted = when(
        size(spans) > 0, let(prefix_scan(spans["end"], greatest), mask_spans)
    ).otherwise(text)
    return _with_spans(docs, rules).select(
        inline(array(col("row").withField("text", redacted)))
    )


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], postings: DataFrame | None = None
) -> DataFrame:
    """Add `spans` by running indexed rules on their candidates and rules without required trigrams on every text."""
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each rule a kind of its own")
    rows = select_keyed_rows(docs)
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    if queries:
        if postings is None:
            postings = build_trigram_postings(
                docs, extract_query_trigrams(queries.values())
            )
        candidates = materialize(
            search_postings(postings, queries), "secret-candidates"
        )
        rows = join_on_key(rows, broadcast_if_small(candidates), "left")

    def get_candidate_text(rule: SecretRule) -> Column:
        text = col("row.text").cast("string")
        return (
            when(array_contains("satisfied", rule.kind), text)
            if rule.kind in queries
            else text
        )

    rule_spans = array(
        *(
            _find_rule_spans(get_candidate_text(rule), rule, rank)
            for rank, rule in enumerate(rules)
        )
    )
    spans = transform(
        sort_array(flatten(array_compact(rule_spans))),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return rows.select("doc_id", "row", spans.alias("spans"))


def _find_rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's spans, or null if nothing matches. Offsets are prefix sums of the gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(matches, ends, build_span)
        values = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        valid_spans = zip_with(
            spans,
            values,
            lambda span, value: when(length(value) >= rule.min_length, span),
        )
        return array_compact(valid_spans)

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rank": lit(rank),
            "kind": lit(rule.kind),
            "end": end,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    all_matches = regexp_extract_all(text, lit(rule.pattern), 0)
    return let(
        all_matches, lambda matches: when(size(matches) > 0, locate_matches(matches))
    )
