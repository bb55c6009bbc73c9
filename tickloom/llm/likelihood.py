"""Score documents by their marginal probability under a subword unigram model.

No piece spans two words, so a document's lattice is the product of its words' lattices. The forward recursion
therefore runs once per distinct word of the corpus, and a document's score is a sum of per-word lookups.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tickloom.llm.blocks import (
    Columns,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    map_blocks,
    segment_sums,
    split_words,
)
from tickloom.llm.corpus import materialize, text_or_empty
from tickloom.llm.lattice import PieceModel

_WORD_VALUES = ("known", "log_count", "log_prob")
_BROADCAST_WORD_BYTES = 32


def score_likelihood(
    docs: DataFrame,
    model: PieceModel,
    training: Column | None = None,
    refits: int = 2,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Return (doc_id, training, n_tokens, n_known, train_tokens, base_score, score) for each row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. `score` is the log10
    probability of the text marginalised over all segmentations, after `refits` expectation-maximisation (EM)
    iterations have fitted `model` to the rows where `training` is true (all, by default). The vocabulary stays fixed.
    `base_score` is the log10 probability under a word unigram model of those rows with add-one smoothing.
    `train_tokens` is the number of training tokens, and `n_known` counts this text's tokens seen in training.

    Short words with a relative frequency of at least 1 / `broadcast_words` are broadcast, which caps the lookup table
    at `broadcast_words` rows. Only the rest are joined, to avoid skew from hot keys. A null or empty text has only the
    end token. Rows with null ids and duplicate rows are preserved, and each counts in training. A null `training`
    value is treated as false.
    """
    training = lit(True) if training is None else coalesce(training, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"),
        training.alias("training"),
        text_or_empty().alias("text"),
    )
    partial_counts = map_blocks(
        texts, _count_words, "word string, occurrences long, trained long"
    )
    sums = [F.sum(name).alias(name) for name in ("occurrences", "trained")]
    counts = materialize(partial_counts.groupBy("word").agg(*sums), "word-counts")
    total_words, train_words, vocab_size = (
        n or 0 for n in counts.agg(*sums, count_if(counts.trained > 0)).first()
    )
    n_train_docs = texts.filter("training").count()

    model = refit_pieces(model, counts, n_train_docs, refits)
    word_values = materialize(_word_values(counts, model), "word-values")
    is_short = octet_length("word") <= _BROADCAST_WORD_BYTES
    totals = _sum_by_document(
        texts,
        word_values,
        is_short & (col("occurrences") >= total_words / broadcast_words),
    )

    end_token_known = int(n_train_docs > 0)
    train_tokens = train_words + n_train_docs
    log_denominator = math.log10(train_tokens + vocab_size + end_token_known + 1)
    n_tokens = col("n_words") + 1
    return totals.select(
        "doc_id",
        "training",
        n_tokens.alias("n_tokens"),
        (col("known").cast("long") + end_token_known).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count") + math.log10(n_train_docs + 1) - n_tokens * log_denominator
        ).alias("base_score"),
        ((col("log_prob") + float(model.log_probs[-1])) / math.log(10)).alias("score"),
    )


def refit_pieces(
    prior: PieceModel, counts: DataFrame, n_docs: int, n_iterations: int
) -> PieceModel:
    """Refit piece probabilities by EM on `counts` (word, trained) from `n_docs` documents.

    Each task pre-aggregates its output to one row per piece.
    """
    model = prior
    for _ in range(n_iterations):
        expected_counts = _expected_piece_counts(
            model, counts.filter(col("trained") > 0).select("word", "trained")
        )
        expected_counts[-1] = n_docs
        model = prior.refitted(expected_counts)
    return model


def _expected_piece_counts(model: PieceModel, counts: DataFrame) -> np.ndarray:
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        expected = sum(
            model_bc.value.expected_counts(batch["word"], batch["trained"].to_numpy())
            for batch in batches
        )
        piece_ids = np.flatnonzero(expected)
        yield {"piece": piece_ids, "uses": np.atleast_1d(expected)[piece_ids]}

    totals = (
        map_batches(counts, run_e_step, "piece int, uses double")
        .groupBy("piece")
        .agg(F.sum("uses"))
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(model.log_probs)
    ).astype(np.float64)


def _count_words(block: pa.RecordBatch) -> Columns:
    words = split_words(pc.ascii_lower(block["text"]))
    is_training = np.repeat(
        block["training"].to_numpy(zero_copy_only=False), np.diff(words.bounds)
    )
    return {
        "word": words.vocabulary,
        "occurrences": np.bincount(words.ids),
        "trained": np.bincount(words.ids[is_training], minlength=len(words.vocabulary)),
    }


def _word_values(counts: DataFrame, model: PieceModel) -> DataFrame:
    """Compute each word's per-occurrence contribution to a document's totals."""
    model_bc = counts.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        train_counts = batch["trained"].to_numpy()
        return {
            "word": batch["word"],
            "occurrences": batch["occurrences"],
            "known": np.minimum(train_counts, 1.0),
            "log_count": np.log10(train_counts + 1),
            "log_prob": model_bc.value.word_log_probs(batch["word"]),
        }

    schema = (
        "word string, occurrences long, known double, log_count double, log_prob double"
    )
    return map_batches(counts, lambda batches: map(score_batch, batches), schema)


def _sum_by_document(
    texts: DataFrame, word_values: DataFrame, is_frequent: Column
) -> DataFrame:
    """Sum word values per row, using a broadcast lookup for frequent words and a join for the rest."""
    lookup_bc = texts.sparkSession.sparkContext.broadcast(
        word_values.filter(is_frequent).drop("occurrences").toArrow()
    )

    def sum_frequent(block: pa.RecordBatch) -> Columns:
        lookup = lookup_bc.value
        words = split_words(pc.ascii_lower(block["text"]))
        lookup_indices = pc.index_in(words.vocabulary, lookup["word"].combine_chunks())
        is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[words.ids]
        vocab_values = {
            name: lookup[name].take(lookup_indices).fill_null(0).to_numpy()
            for name in _WORD_VALUES
        }
        return {
            name: segment_sums(values[words.ids], words.bounds)
            for name, values in vocab_values.items()
        } | {
            "doc_id": block["doc_id"],
            "training": block["training"],
            "n_words": np.diff(words.bounds),
            "rare": to_list_array(
                words.vocabulary.take(words.ids[is_rare]),
                lengths_to_offsets(is_rare)[words.bounds],
            ),
        }

    schema = "doc_id long, training boolean, n_words long, known double, log_count double, log_prob double"
    partial_scores = map_blocks(texts, sum_frequent, f"{schema}, rare array<string>")
    partial_scores = materialize(
        partial_scores.withColumn("row_id", monotonically_increasing_id()),
        "partial-scores",
    )
    rare_scores = (
        partial_scores.select("row_id", explode("rare").alias("word"))
        .join(word_values.filter(~is_frequent), "word")
        .groupBy("row_id")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _WORD_VALUES))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in _WORD_VALUES
    }
    return partial_scores.join(rare_scores, "row_id", "left").withColumns(totals)
