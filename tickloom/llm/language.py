"""Language identification for texts that may mix languages.

Each word's script determines its candidate languages, which are scored using character n-grams. Viterbi decoding
then finds the best label sequence over all words, with a penalty for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit

from tickloom.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    split_into_blocks,
    lengths_to_offsets,
    extend_hash,
    hash_buckets,
    to_list_array,
    map_batches,
    offsets_to_segment_ids,
    concat_ranges,
    make_text_udf,
)
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.scripts import SCRIPT_CODES, LetterRuns, find_letter_runs

UNDETERMINED = "und"

# In natural-log units. The cap limits one word's evidence against a language, so a single word cannot force a switch.
SWITCH_PENALTY = 12.0
_WORD_EVIDENCE_CAP = 8.0
_EXCLUDED_SCORE = -1e4

_NGRAM_ORDERS = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS

# A language is a candidate for a script if at least this share of its words is written in it.
_MIN_SCRIPT_SHARE = 0.01


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character n-gram classifier. `log_probs` and `uses_script` have one column per language, most frequent first."""

    languages: tuple[str, ...]
    log_probs: np.ndarray
    uses_script: np.ndarray

    def label(self, texts: pa.Array, penalty: float = SWITCH_PENALTY) -> Columns:
        """Compute the prediction columns of `identify_language` for one block of texts."""
        runs = find_letter_runs(texts)
        scores = self._word_scores(runs)
        states = viterbi(scores, runs.bounds, penalty)
        labels = np.array([*self.languages, UNDETERMINED], object)

        word_text_ids = offsets_to_segment_ids(runs.bounds)
        first = np.flatnonzero(
            np.diff(word_text_ids * len(labels) + states, prepend=-1)
        )
        last = np.append(first, len(states))[1:] - 1
        span_text_ids = word_text_ids[first]
        span_states = states[first]
        offsets = runs.origins[span_text_ids]
        spans = pa.StructArray.from_arrays(
            [
                runs.starts[first] - offsets,
                runs.starts[last] + runs.lengths[last] - offsets,
                labels[span_states],
            ],
            ["start", "end", "lang"],
        )

        logits = np.add.reduceat(scores, first, dtype=np.float64)
        confidence = np.exp(
            logits[np.arange(len(first)), span_states]
            - np.logaddexp.reduce(logits, axis=1)
        )
        letter_counts = np.add.reduceat(runs.lengths, first)
        lang_weights = np.zeros((len(texts), len(labels)))
        np.add.at(
            lang_weights, (span_text_ids, span_states), letter_counts * confidence
        )
        lang_weights[:, -1] = 0
        top_share = lang_weights.max(axis=1) / np.maximum(
            np.bincount(span_text_ids, letter_counts, len(texts)), 1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letter, labels[lang_weights.argmax(axis=1)], UNDETERMINED
            ),
            "score": np.where(has_letter, np.minimum(top_share, 1), 0.0),
            "spans": to_list_array(spans, np.searchsorted(first, runs.bounds)),
        }

    def _word_scores(self, runs: LetterRuns) -> np.ndarray:
        """Return a word-by-language score matrix, with an extra last column for words in an unknown script."""
        word_ids, buckets, offsets = _distinct_word_ngrams(runs)
        word_scripts = np.zeros(len(offsets) - 1, np.uint8)
        word_scripts[word_ids] = runs.scripts
        candidates = self.uses_script[word_scripts]
        scores = sum(
            np.add.reduceat(self.log_probs.take(bucket_ids, axis=0), offsets[:-1])
            for bucket_ids in buckets
        )
        best = scores.max(axis=1, where=candidates, initial=-np.inf, keepdims=True)
        scores = np.where(
            candidates,
            np.maximum((scores - best) / _NGRAM_ORDERS, -_WORD_EVIDENCE_CAP),
            _EXCLUDED_SCORE,
        )
        unknown_scores = np.where(candidates.any(axis=1), _EXCLUDED_SCORE, 0)
        return (
            np.column_stack([scores, unknown_scores])
            .astype(np.float32)
            .take(word_ids, axis=0)
        )


def fit_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the `text` and `lang` columns of `docs`.

    Rows with a null or `und` label are ignored; if none remain, the model has no languages. Each task hashes its
    n-grams into a fixed number of buckets, so the model's size depends only on the number of languages.
    """
    labelled_df = docs.select("lang", text_or_empty().alias("text")).filter(
        col("lang") != UNDETERMINED
    )
    lang_counts = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = tuple(row.lang for row in lang_counts.collect())
    counts = np.zeros((_BUCKETS + SCRIPT_CODES, len(languages)))
    if languages:
        lang_index = (array_position(lit(list(languages)), col("lang")) - 1).alias(
            "language"
        )
        train_df = labelled_df.select(lang_index, "text")
        partial_counts = map_batches(
            train_df, _count_features, "language int, feature int, count double"
        )
        totals = (
            partial_counts.groupBy("language", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()

    # The counts take a megabyte per language, so normalise them in place.
    ngrams, scripts = np.split(counts, [_BUCKETS])
    for features in (ngrams, scripts):
        features /= np.maximum(features.sum(axis=0), 1)
    background = (
        ngrams.sum(axis=1, keepdims=True) / max(len(languages), 1) + 1 / _BUCKETS
    )
    ngrams *= 0.99
    ngrams += 0.005 * background
    log_probs = np.log(ngrams, out=ngrams).astype(np.float32)
    return LanguageIdentifier(languages, log_probs, scripts >= _MIN_SCRIPT_SHARE)


def identify_language(
    docs: DataFrame, model: LanguageIdentifier, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return (doc_id, lang_pred, score, spans) for each row, predicted from its text alone and without a shuffle.

    `spans` holds the (start, end, lang) of each monolingual span, in code points; a span in an unknown script is
    `und`. `score` is the fraction of letters in `lang_pred`, with each span weighted by its confidence. Ties go to
    the language with the most training rows. A text that is null or has no letters is `und` with score 0, as is every
    text if the model has no languages. Rows with null ids and duplicate rows are preserved.
    """
    return docs.select(
        "doc_id", _predict_labels(docs, model, penalty).alias("labels")
    ).select("doc_id", "labels.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows of `docs` whose predicted language scores at least `min_score`, preserving all columns.

    Texts that are null or have no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(
        _predict_labels(docs, model, SWITCH_PENALTY).score
        >= max(min_score, np.finfo(float).tiny)
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the state (column) per row that maximises each sequence's total score minus `penalty` per state change.

    `offsets` splits the rows into sequences, which are decoded as one batch. Rows are arranged in time-major order,
    longest sequence first, so that each step is a contiguous slice.
    """
    lengths = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets[concat_ranges(0, lengths)] + np.repeat(
        length_rank, lengths
    )
    trellis = np.empty((scores.shape[1], len(scores)), scores.dtype)
    trellis[:, packed_indices] = scores.T
    steps = list(zip(step_offsets.tolist(), batch_sizes.tolist()))

    # Scores are relative to each step's maximum, so switching beats staying when a state's score is below -penalty.
    prev_scores = np.zeros((len(trellis), len(lengths)), scores.dtype)
    for start, count in steps:
        step_scores = trellis[:, start : start + count]
        step_scores += np.maximum(prev_scores[:, :count], -penalty)
        step_scores -= step_scores.max(axis=0)
        prev_scores = step_scores

    states = trellis.argmax(axis=0)
    is_self_transition = trellis >= -penalty
    columns = np.arange(len(scores))
    next_states = states[:0]
    for start, count in reversed(steps):
        continuing = slice(start, start + len(next_states))
        np.copyto(
            states[continuing],
            next_states,
            where=is_self_transition[next_states, columns[continuing]],
        )
        next_states = states[start : start + count]
    return states[packed_indices]


def _predict_labels(
    docs: DataFrame, model: LanguageIdentifier, penalty: float
) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    block_bytes = 8 * BLOCK_BYTES // max(len(model.languages), 8)
    predict = make_text_udf(
        docs.sparkSession,
        lambda texts: model_bc.value.label(texts, penalty),
        schema,
        block_bytes,
    )
    return predict(text_or_empty())


def _distinct_word_ngrams(
    runs: LetterRuns,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Dictionary-encode the words and hash the n-grams of each distinct word.

    Return each word's dictionary id, one bucket array per n-gram order, and each distinct word's offsets into those
    arrays. An n-gram of every order ends at each letter and at the end-of-word marker, left-padded with zeros.
    """
    letters = runs.points[concat_ranges(runs.starts, runs.lengths)]
    buffers = [
        None,
        pa.py_buffer(letters.itemsize * lengths_to_offsets(runs.lengths)),
        pa.py_buffer(letters),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(runs.starts), buffers
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    run_indices = np.zeros(len(encoded.dictionary), np.int64)
    run_indices[word_ids] = np.arange(len(word_ids))

    offsets = lengths_to_offsets(runs.lengths[run_indices] + 1)
    code_points = runs.points[
        concat_ranges(runs.starts[run_indices], np.diff(offsets))
    ].astype(np.uint64)
    code_points[offsets[1:] - 1] = 0
    buckets = []
    prefix_hashes = np.zeros_like(code_points)
    for order in range(_NGRAM_ORDERS):
        hashes = extend_hash(prefix_hashes, code_points)
        buckets.append(hash_buckets(hashes + np.uint64(order), _BUCKET_BITS))
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[offsets[:-1]] = 0
    return word_ids, buckets, offsets


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield one task's feature counts per language: n-gram buckets first, then word counts by script."""
    totals = defaultdict(lambda: np.zeros(_BUCKETS + SCRIPT_CODES))
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            for block in split_into_blocks(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                runs = find_letter_runs(block["text"])
                word_ids, buckets, offsets = _distinct_word_ngrams(runs)
                weights = np.repeat(np.bincount(word_ids), np.diff(offsets))
                totals[language][:_BUCKETS] += sum(
                    np.bincount(bucket_ids, weights, _BUCKETS) for bucket_ids in buckets
                )
                totals[language][_BUCKETS:] += np.bincount(
                    runs.scripts, minlength=SCRIPT_CODES
                )
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield {
            "language": np.full(len(feature_ids), language),
            "feature": feature_ids,
            "count": counts[feature_ids],
        }
