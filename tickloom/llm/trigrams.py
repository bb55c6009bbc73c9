"""A trigram inverted index, and Boolean queries that prefilter candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index stores lowercase ASCII trigrams,
so it supports both case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_set,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from tickloom.llm.corpus import DOC_KEY, select_keyed_texts
from tickloom.llm.expressions import let

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_ALTERNATIVES = 16

# Java syntax that Python would misparse: nested classes, class intersections, vertical whitespace, Unicode case folding.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*\[|&&|\\v|\(\?[a-z]*u")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and nested queries: AND if `needs_all` is set, otherwise OR."""

    needs_all: bool
    terms: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate that checks whether a document's trigram array satisfies the query."""
        predicates = (
            (
                array_contains(doc_trigrams, t)
                if isinstance(t, str)
                else t.holds(doc_trigrams)
            )
            for t in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, predicates)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query satisfied by every text that matches `pattern`, or None if no required trigrams can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return None
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def build_trigram_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index of a corpus as rows of (trigram, doc_id, text_hash).

    The full index can be stored and reused with any later rules. For a one-off scan, pass only the `trigrams` it needs.
    """
    lowercase_text = lower("text")
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lowercase_text, lit(r"(?=(\p{ASCII}{3}))"), 1)
        )
    else:
        doc_trigrams = let(
            lowercase_text,
            lambda text: F.filter(
                lit(sorted(trigrams)), lambda trigram: text.contains(trigram)
            ),
        )
    return select_keyed_texts(docs).select(
        explode(doc_trigrams).alias("trigram"), *DOC_KEY
    )


def extract_query_trigrams(queries: Iterable[TrigramQuery]) -> list[str]:
    """Return the sorted, distinct trigrams referenced by `queries`."""
    return sorted(set().union(*(query.trigrams() for query in queries)))


def search_postings(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return the documents that match any query, as (doc_id, text_hash, satisfied: the matching query names).

    A single aggregation by document computes the posting list intersections and unions for all queries, so a frequent
    trigram is never a shuffle key.
    """
    query_postings = postings.filter(
        col("trigram").isin(extract_query_trigrams(queries.values()))
    )
    trigrams_by_doc = query_postings.groupBy(*DOC_KEY).agg(
        collect_set("trigram").alias("present")
    )
    matched_names = array(
        *(when(query.holds(col("present")), name) for name, query in queries.items())
    )
    return trigrams_by_doc.select(
        *DOC_KEY, array_compact(matched_names).alias("satisfied")
    ).filter(size("satisfied") > 0)


def _build_and_query(terms: Iterable[TrigramQuery | str | None]) -> TrigramQuery | None:
    required_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return TrigramQuery(True, required_terms) if required_terms else None


def _build_or_query(terms: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else TrigramQuery(False, alternatives)


def _build_strings_query(strings: set[str]) -> TrigramQuery | None:
    return _build_or_query(
        _build_and_query(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(strings)
    )


def _build_sequence_query(nodes: Iterable[tuple]) -> TrigramQuery | None:
    """Expand each run of nodes that matches only a few strings, and require one string from every run."""
    clauses, run_strings = [], {""}
    for node in nodes:
        node_strings = _expand_node(*node)
        extended = _concat_alternatives(run_strings, node_strings)
        if extended is None:
            clauses += [
                _build_strings_query(run_strings),
                None if node_strings else _build_inner_query(*node),
            ]
        run_strings = extended or node_strings or {""}
    return _build_and_query([*clauses, _build_strings_query(run_strings)])


def _build_inner_query(opcode: int, argument: tuple) -> TrigramQuery | None:
    if opcode is syntax.BRANCH:
        return _build_or_query(map(_build_sequence_query, argument[-1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and argument[0] > 0):
        return _build_sequence_query(argument[-1])
    return None


def _expand_node(opcode: int, argument: tuple | int) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if there are too many or any is non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode is syntax.RANGE and argument[1] < 128:
        return _union_alternatives(
            {chr(code_point).lower()}
            for code_point in range(argument[0], argument[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_alternatives(_expand_node(*member) for member in argument)
    if opcode is syntax.BRANCH:
        return _union_alternatives(map(_expand_sequence, argument[-1]))
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if opcode in _REPEAT_OPCODES and argument[1] <= 3:
        min_repeats, max_repeats, body = argument
        return _union_alternatives(
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_alternatives, (_expand_node(*node) for node in nodes), {""})


def _concat_alternatives(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    return (
        None
        if prefixes is None or suffixes is None
        else _union_alternatives(
            {prefix + suffix for suffix in suffixes} for prefix in prefixes
        )
    )


def _union_alternatives(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    strings = set().union(*alternatives)
    return strings if len(strings) <= _MAX_ALTERNATIVES else None
