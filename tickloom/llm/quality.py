"""Quality filtering with weak supervision: a label model combines the votes of heuristic rules.

The label model follows Dawid and Skene (1979). Votes are conditionally independent given the document's class (good or
bad), and each rule has its own per-class accuracy. Expectation-maximisation estimates these accuracies without labels.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tickloom.llm.corpus import select_keyed_texts, materialize
from tickloom.llm.expressions import let, index_array

BAD, ABSTAIN, GOOD = VOTES = (0, 1, 2)

# The model is fitted on vote pattern counts. This caps the number of patterns at 3^12 regardless of corpus size.
MAX_RULES = 12

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Prior pseudocounts (bad, abstain, good) for each rule. They prevent label switching between the two latent classes.
_PRIOR_VOTES_IF_GOOD = (0.1, 1.0, 8.9)
_PRIOR_VOTES_IF_BAD = (4.0, 1.0, 5.0)


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule with two SQL predicates on the `text_statistics` columns. It abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    QualityRule(
        "capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"
    ),
    QualityRule(
        "mark_runs", "n_mark_runs > 0.1 * n_words", "n_mark_runs < 0.02 * n_words"
    ),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "n_words > 0",
    ),
    QualityRule(
        "function_words",
        "n_short_words < 0.05 * n_words - 1",
        "n_short_words > 0.15 * n_words",
    ),
    QualityRule(
        "sentences",
        "n_sentence_ends < 0.01 * n_words - 0.5",
        "n_sentence_ends > 0.02 * n_words",
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 1 AND n_dup_lines < 0.1 * n_lines",
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the prior for the good class and each rule's class-conditional vote probabilities."""

    good_share: float
    votes_if_good: Sequence[Sequence[float]]
    votes_if_bad: Sequence[Sequence[float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        return [
            (p_good * if_good[GOOD] + p_bad * if_bad[BAD])
            / (1 - p_good * if_good[ABSTAIN] - p_bad * if_bad[ABSTAIN])
            for if_good, if_bad in zip(self.votes_if_good, self.votes_if_bad)
        ]

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document is good given its votes."""
        p_good = self.good_share * math.prod(
            probs[vote] for probs, vote in zip(self.votes_if_good, votes)
        )
        p_bad = (1 - self.good_share) * math.prod(
            probs[vote] for probs, vote in zip(self.votes_if_bad, votes)
        )
        return p_good / (p_good + p_bad)

    def posterior_column(self, votes: Column) -> Column:
        """Compute `posterior` for a column of vote arrays."""
        odds = lit(self.good_share / (1 - self.good_share))
        for rule_idx, (if_good, if_bad) in enumerate(
            zip(self.votes_if_good, self.votes_if_bad)
        ):
            odds *= lit([if_good[vote] / if_bad[vote] for vote in VOTES])[
                votes[rule_idx]
            ]
        return odds / (1 + odds)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id and the counts used by the quality rules. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    word 3-grams that occur more than once. All counts are 0 for null or empty text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = select_keyed_texts(docs).select(
        "doc_id",
        "text",
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words, 3),
        "n_lines": size(lines),
        "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_short_words": regexp_count(text, lit(r"\s\p{Ll}{1,3}+(?![^\s.,])")),
        "n_mark_runs": regexp_count(text, lit(r"[!?#*$%&|<>=~^]{2,}")),
        "n_sentence_ends": regexp_count(text, lit(r"[.!?](?<![!?].)(?!\S)")),
    }
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def apply_quality_rules(rules: Sequence[QualityRule] = DEFAULT_RULES) -> Column:
    """Build an array column with each rule's vote on a row of `text_statistics`."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    return array(
        *(
            when(expr(r.bad_if), BAD).when(expr(r.good_if), GOOD).otherwise(ABSTAIN)
            for r in rules
        )
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> LabelModel:
    """Fit the label model by expectation-maximisation, given the document count for each vote pattern."""
    total = sum(pattern_counts.values())
    posteriors = {
        votes: 0.5 ** (votes.count(BAD) ** 2) for votes in sorted(pattern_counts)
    }
    for _ in range(max_iterations):
        good_weights = {
            votes: pattern_counts[votes] * posterior
            for votes, posterior in posteriors.items()
        }
        bad_weights = {
            votes: pattern_counts[votes] - weight
            for votes, weight in good_weights.items()
        }
        model = LabelModel(
            (sum(good_weights.values()) + 1) / (total + 2),
            _vote_probabilities(good_weights, _PRIOR_VOTES_IF_GOOD),
            _vote_probabilities(bad_weights, _PRIOR_VOTES_IF_BAD),
        )
        prev_posteriors, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in posteriors
        }
        if all(
            abs(posteriors[votes] - prev_posteriors[votes]) < tolerance
            for votes in posteriors
        ):
            break
    return model


def rate_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> tuple[DataFrame, LabelModel]:
    """Return each row's `text_statistics`, `votes` and `quality` (probability of being good), and the fitted model.

    Texts are read once and never shuffled. Null or empty texts get quality 0 and are excluded from the fit. Rows with
    null ids and duplicate rows are preserved, and each contributes to the fit.
    """
    stats = materialize(text_statistics(docs), "text-statistics").withColumn(
        "votes", apply_quality_rules(rules)
    )
    has_words = col("n_words") > 0
    pattern_counts = stats.filter(has_words).groupBy("votes").count().collect()
    model = fit_label_model({tuple(votes): count for votes, count in pattern_counts})
    return (
        stats.withColumn(
            "quality",
            when(has_words, model.posterior_column(col("votes"))).otherwise(0.0),
        ),
        model,
    )


def _vote_probabilities(
    weights: Mapping[tuple[int, ...], float], prior: Sequence[float]
) -> list[list[float]]:
    counts_by_rule = [list(prior) for _ in next(iter(weights), ())]
    for votes, weight in weights.items():
        for counts, vote in zip(counts_by_rule, votes):
            counts[vote] += weight
    return [[count / sum(counts) for count in counts] for counts in counts_by_rule]


def _words_in_repeated_windows(words: Column, width: int) -> Column:
    """Count the words covered by n-grams of `width` words that occur more than once.

    Sorting makes duplicate n-grams adjacent. Each repeated n-gram contributes only its words before the start of the
    next one, so overlaps are counted once.
    """

    def build_ngram(i: Column) -> Column:
        return struct(
            concat_ws(" ", *(words[i + step] for step in range(width))).alias("phrase"),
            i.alias("at"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.phrase == get(ngrams, i - 1).phrase) | (
                ngram.phrase == get(ngrams, i + 1).phrase
            )

        return sort_array(F.filter(ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(width))
        )
        return aggregate(word_counts, lit(0), lambda total, count: total + count)

    sorted_ngrams = sort_array(
        transform(index_array(size(words) - width + 1), build_ngram)
    )
    return let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
