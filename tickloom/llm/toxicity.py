"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for ordinary (non-toxic) text.

Words are split into four-letter subword tokens, so the inflections and compounds of an insult share their first
token. Each model keeps class-specific counts for toxicity indicators: n-grams that are significantly more common in
toxic documents. All other n-grams, including every rare one, back off to continuation counts shared by both classes.
Sampling noise from thousands of harmless words then cancels out instead of masking the few informative ones.

In two-row arrays, row 0 is the ordinary class and row 1 is the toxic class.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.blocks import (
    Columns,
    lengths_to_offsets,
    extend_hash,
    hash_buckets,
    map_blocks,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tickloom.llm.corpus import DOC_KEY, select_keyed_texts, materialize
from tickloom.llm.scripts import find_letter_runs
from tickloom.llm.shingles import shingle_sets

DISCOUNT = 0.75

_TOKEN_LETTERS = 4
_TOKEN_BITS = 20
VOCABULARY_SIZE = 1 << _TOKEN_BITS
_TEXT_START, _ANY_HISTORY = 0, -1
_CLASSES = ("ordinary", "toxic")

# An n-gram is an indicator if its document frequency has at least this lift in the toxic class and passes a G-test.
# About 10^4 tokens and 10^6 bigrams are tested, so the G thresholds are critical values for p < 10^-4 and p < 10^-6.
_MIN_LIFT = 4
_TOKEN_G, _BIGRAM_G = 15.1, 23.9

_MIN_HASHES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted bigram language models for the ordinary and toxic classes.

    P(token | history) is `own + backoff[history] * continuation[token]` for an indicator bigram, and
    `rest[history] * shared` otherwise. A bigram is an indicator if its token is flagged in `is_cue` or if it is in
    `bigrams`, whose discounted relative frequencies are stored in `own`.
    """

    shared: np.ndarray
    continuation: np.ndarray
    backoff: np.ndarray
    rest: np.ndarray
    is_cue: np.ndarray
    bigrams: pd.Index
    own: np.ndarray
    prior_log_odds: float
    typical_tokens: float

    def probabilities(self, histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | history) for each token under both models."""
        probs = self.rest.take(histories, axis=1) * self.shared[tokens]
        bigram_idx = self.bigrams.get_indexer(histories * VOCABULARY_SIZE + tokens)
        indicator_idx = np.flatnonzero(self.is_cue[tokens] | (bigram_idx >= 0))
        probs[:, indicator_idx] = (
            self.backoff[:, histories[indicator_idx]]
            * self.continuation[:, tokens[indicator_idx]]
        )
        probs[:, bigram_idx >= 0] += self.own[:, bigram_idx[bigram_idx >= 0]]
        return probs

    def score(self, texts: pa.Array) -> Columns:
        """Compute the `score_toxicity` score columns for one block of texts."""
        histories, tokens, offsets = _hash_bigrams(texts)
        log_probs = np.log(self.probabilities(histories, tokens))
        ordinary, toxic = (
            segment_sums(row, offsets) / np.maximum(np.diff(offsets), 1)
            for row in log_probs
        )
        log_odds = self.typical_tokens * (toxic - ordinary) + self.prior_log_odds
        return {
            "score": np.exp(-np.logaddexp(0, -log_odds)),
            "toxic_loglik": toxic,
            "ordinary_loglik": ordinary,
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bigrams: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels` (doc_id, toxic).

    At most `max_examples` ids per class are sampled by hash, and exact and near-duplicate texts are deduplicated.
    The model stores counts for at most the `max_bigrams` most frequent indicator bigrams; its size is otherwise
    fixed. Null ids and labels are ignored, and an id with both labels is treated as toxic. Without examples of both
    classes there are no indicators, and every text scores the prior (the smoothed fraction of toxic labels).
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    valid_labels = materialize(valid_labels, "toxicity-labels")
    n_ordinary, n_toxic = _count_by_class(valid_labels)

    examples = materialize(
        _select_training_examples(docs, valid_labels, max_examples), "toxicity-examples"
    )
    class_sizes = _count_by_class(examples)
    partial_counts = map_blocks(
        examples,
        _count_bigrams,
        "label int, history int, token int, count long, docs long",
    )
    class_aggs = [
        F.sum(when(col("label") == label, col(measure)).otherwise(0)).alias(
            f"{name}_{measure}"
        )
        for label, name in enumerate(_CLASSES)
        for measure in ("count", "docs")
    ]
    counts = materialize(
        partial_counts.groupBy("history", "token").agg(*class_aggs), "toxicity-counts"
    )
    bigrams = counts.where(col("history") != _ANY_HISTORY)
    unigrams = counts.where(col("history") == _ANY_HISTORY)

    distinct_counts = [count_if(col(f"{name}_count") > 0) for name in _CLASSES]
    totals = [F.sum(f"{name}_count") for name in _CLASSES]
    successor_counts, history_counts = np.split(
        _to_token_array(bigrams.groupBy("history").agg(*distinct_counts, *totals)), 2
    )
    context_counts, pooled_context_counts = np.split(
        _to_token_array(bigrams.groupBy("token").agg(*distinct_counts, count("*"))), [2]
    )
    shared_probs = _interpolate_counts(pooled_context_counts, 1 / VOCABULARY_SIZE)[0]
    continuation = _interpolate_counts(context_counts, shared_probs)
    backoff = np.where(
        history_counts > 0,
        DISCOUNT * successor_counts / np.maximum(history_counts, 1),
        1,
    )

    indicator_tokens = unigrams.where(
        _is_toxic_indicator(*map(lit, class_sizes), _TOKEN_G)
    ).select("token", lit(1).alias("cue"))
    is_indicator = _to_token_array(indicator_tokens)[0] > 0
    indicator_bigrams = _select_indicator_bigrams(
        bigrams, unigrams, indicator_tokens, max_bigrams
    )
    history, token = (
        indicator_bigrams[name].to_numpy().astype(np.int64)
        for name in ("history", "token")
    )
    indicator_counts = np.stack(
        [indicator_bigrams[f"{name}_count"].to_numpy() for name in _CLASSES]
    )
    discounted_probs = np.maximum(indicator_counts - DISCOUNT, 0) / np.maximum(
        history_counts[:, history], 1
    )

    # Ordinary text has little data on what follows an indicator, so both classes use the toxic counts there.
    # Otherwise an unseen suffix on a known insult would count as evidence for the ordinary class.
    backoff[0, is_indicator] = backoff[1, is_indicator]
    discounted_probs[0, is_indicator[history]] = discounted_probs[
        1, is_indicator[history]
    ]

    def compute_indicator_mass(unigram_probs: np.ndarray) -> np.ndarray:
        """For each history, sum `unigram_probs` over the tokens that are indicators after it."""
        return unigram_probs[is_indicator].sum() + np.bincount(
            history, unigram_probs[token] * ~is_indicator[token], VOCABULARY_SIZE
        )

    bigram_mass = np.stack(
        [np.bincount(history, row, VOCABULARY_SIZE) for row in discounted_probs]
    )
    residual_weights = (
        1
        - bigram_mass
        - backoff * np.stack([compute_indicator_mass(row) for row in continuation])
    ) / (1 - compute_indicator_mass(shared_probs))
    return ToxicityModel(
        *(
            table.astype(np.float32)
            for table in (shared_probs, continuation, backoff, residual_weights)
        ),
        is_cue=is_indicator,
        bigrams=pd.Index(history * VOCABULARY_SIZE + token),
        own=discounted_probs,
        prior_log_odds=math.log((n_toxic + 1) / (n_ordinary + 2)),
        typical_tokens=float(history_counts.sum()) / max(sum(class_sizes), 1),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return (doc_id, score, toxic_loglik, ordinary_loglik) for each row, using only its text and without a shuffle.

    The last two columns are per-token natural-log likelihoods. `score` is the probability that a document of average
    length with those likelihoods is toxic. A text that is null or has no letters gets log-likelihoods of 0 and scores
    the prior. Rows with null ids and duplicate rows are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, score double, toxic_loglik double, ordinary_loglik double"
    texts = select_keyed_texts(docs).drop("text_hash")
    return map_blocks(
        texts,
        lambda block: {"doc_id": block["doc_id"]}
        | broadcast_model.value.score(block["text"]),
        schema,
    )


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return each token's history, the hashed tokens, and the per-text offsets."""
    runs = find_letter_runs(texts)
    tokens_per_run = -(-runs.lengths // _TOKEN_LETTERS)
    offsets_in_run = _TOKEN_LETTERS * concat_ranges(0, tokens_per_run)
    starts = np.repeat(runs.starts, tokens_per_run) + offsets_in_run
    remaining = np.repeat(runs.lengths, tokens_per_run) - offsets_in_run
    hashes = extend_hash(np.uint64(1), (offsets_in_run == 0).astype(np.uint64))
    for i in range(_TOKEN_LETTERS):
        hashes = extend_hash(
            hashes, runs.points.take(starts + i, mode="clip") * (remaining > i)
        )
    tokens = hash_buckets(hashes, _TOKEN_BITS)
    offsets = lengths_to_offsets(tokens_per_run)[runs.bounds]
    histories = np.append(_TEXT_START, tokens)
    histories[offsets] = _TEXT_START
    return histories[:-1], tokens, offsets


def _count_by_class(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(*(count_if(col("label") == label) for label in (0, 1))).first())


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample (label, text) examples, dropping any text that shares a MinHash value with an earlier one in its class."""
    ordinary, toxic = (
        labels.where(col("label") == label).orderBy(xxhash64("doc_id")).limit(limit)
        for label in (0, 1)
    )
    sample = materialize(
        select_keyed_texts(docs).join(broadcast(ordinary.union(toxic)), "doc_id"),
        "toxicity-sample",
    )

    def compute_min_hashes(block: pa.RecordBatch) -> Columns:
        min_hashes = [
            shingles[:_MIN_HASHES] for shingles in shingle_sets(block["text"], 5)
        ]
        return {name: block[name] for name in (*DOC_KEY, "label")} | {
            "lowest": min_hashes
        }

    signatures = map_blocks(
        sample,
        compute_min_hashes,
        "doc_id long, text_hash long, label int, lowest array<long>",
    )
    exploded_hashes = signatures.select(
        "label",
        explode("lowest"),
        struct(*DOC_KEY, size("lowest").alias("claims")).alias("text"),
    )
    first_seen_counts = (
        exploded_hashes.groupBy("label", "col")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .count()
    )
    unique_docs = first_seen_counts.where(col("count") == col("text.claims")).select(
        "text.*"
    )
    return (
        sample.join(unique_docs, list(DOC_KEY), "left_semi")
        .dropDuplicates(list(DOC_KEY))
        .select("label", "text")
    )


def _count_bigrams(block: pa.RecordBatch) -> Columns:
    """Count occurrences and documents per class for each bigram and unigram (history `_ANY_HISTORY`) in one block."""
    histories, tokens, offsets = _hash_bigrams(block["text"])
    doc_idx = offsets_to_segment_ids(offsets)
    token_columns = {
        "label": block["label"].to_numpy()[doc_idx],
        "token": tokens,
        "doc": doc_idx,
    }
    ngrams = pa.concat_tables(
        pa.table(token_columns | {"history": h})
        for h in (histories, np.full_like(tokens, _ANY_HISTORY))
    )
    grouped = ngrams.group_by(["label", "history", "token"], use_threads=False)
    counts = grouped.aggregate([("doc", "count"), ("doc", "count_distinct")])
    counts = counts.rename_columns({"doc_count": "count", "doc_count_distinct": "docs"})
    return {name: counts[name].combine_chunks() for name in counts.column_names}


def _is_toxic_indicator(
    ordinary_total: Column, toxic_total: Column, min_g: float
) -> Column:
    """Check that `toxic_docs / toxic_total` is at least `_MIN_LIFT` times the ordinary rate and passes a G-test."""
    ordinary = col("ordinary_docs")
    toxic = col("toxic_docs")
    pooled_rate = try_divide(ordinary + toxic, ordinary_total + toxic_total)
    cells = [
        (observed, total * prob)
        for hits, total in ((ordinary, ordinary_total), (toxic, toxic_total))
        for observed, prob in ((hits, pooled_rate), (total - hits, 1 - pooled_rate))
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(0)
        for observed, expected in cells
    )
    return (toxic * ordinary_total >= _MIN_LIFT * ordinary * toxic_total) & (
        g_statistic >= min_g
    )


def _select_indicator_bigrams(
    bigrams: DataFrame, unigrams: DataFrame, indicator_tokens: DataFrame, limit: int
) -> pa.Table:
    """Select bigrams that end in an indicator token or are indicators among the documents containing their history."""
    history_doc_counts = unigrams.select(
        col("token").alias("history"), *(col(f"{c}_docs").alias(c) for c in _CLASSES)
    )

    # Both broadcast tables have at most one row per hashed token.
    joined = bigrams.join(broadcast(history_doc_counts), "history", "left").join(
        broadcast(indicator_tokens), "token", "left"
    )
    indicators = joined.where(
        col("cue").isNotNull() | _is_toxic_indicator(*map(col, _CLASSES), _BIGRAM_G)
    )
    return (
        indicators.select(bigrams.columns)
        .orderBy(desc("toxic_count"), "history", "token")
        .limit(limit)
        .toArrow()
    )


def _to_token_array(df: DataFrame) -> np.ndarray:
    """Collect `df` into a dense array with one row per value column, indexed by the token hash in its first column."""
    tokens, *columns = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros((len(columns), VOCABULARY_SIZE))
    dense[:, tokens] = columns
    return dense


def _interpolate_counts(
    counts: np.ndarray, lower_order: np.ndarray | float
) -> np.ndarray:
    """Normalize each row of counts with absolute discounting, redistributing the removed mass by `lower_order`."""
    discounted_probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    return (
        discounted_probs
        + (1 - discounted_probs.sum(axis=1, keepdims=True)) * lower_order
    )
