"""Corpus operators with production settings, each exposed as a function of a SparkSession and a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tickloom.llm.chat import DEFAULT_TEMPLATE, turns_to_events, format_conversations
from tickloom.llm.corpus import broadcast_if_small, in_fold, materialize
from tickloom.llm.decontamination import flag_contamination
from tickloom.llm.jaccard import near_duplicate_classes
from tickloom.llm.language import fit_language_identifier, identify_language
from tickloom.llm.lattice import PieceModel
from tickloom.llm.likelihood import score_likelihood
from tickloom.llm.packing import build_sequences, pack_documents
from tickloom.llm.quality import rate_quality
from tickloom.llm.secrets import BASE_RULES, scan_secrets
from tickloom.llm.similarity import Similarity
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.tokens import TextEncoder, tokenizer_file
from tickloom.llm.toxicity import fit_toxicity_model, score_toxicity

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read one table of a corpus dataset: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{dataset_dir.rstrip('/')}/{name}.parquet")


def word_encoder() -> TextEncoder:
    """Return the word-level BPE tokenizer from TOKENIZER_DIR, with id 1 as the end-of-document token."""
    return TextEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1, by_word=True)


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the length, repetition and quality filters."""
    scored, _ = rate_quality(read_table(spark, sf_dir, "documents"))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's turns as its loss mask."""
    return format_conversations(
        turns_to_events(read_table(spark, sf_dir, "conversations"))
    )


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format a chat log, then hash the turns and masked text parsed back from each conversation.

    A digest needs the full text in one row, so multi-part conversations are formatted again and concatenated.
    """
    part_digests = materialize(
        _compute_digests(events, "conv_id", "part"), "part-digests"
    )
    multipart = (
        part_digests.groupBy(col("conv_id").alias("long_id"))
        .count()
        .filter(col("count") > 1)
    )
    multipart_ids = broadcast_if_small(
        materialize(multipart.select("long_id"), "long-conversations")
    )
    is_multipart = col("conv_id").eqNullSafe(multipart_ids.long_id)
    multipart_digests = _compute_digests(
        events.join(multipart_ids, is_multipart, "left_semi"), "conv_id"
    )
    return (
        part_digests.join(multipart_ids, is_multipart, "left_anti")
        .drop("part")
        .union(multipart_digests)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels for a fifth of the ids to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's text and removed spans."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id",
        (col("removed_chars") > 0).alias("has_repeats"),
        "removed_chars",
        "spans",
        "text",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans. A fifth of the ids are held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = identify_language(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_classes(
        read_table(spark, sf_dir, "documents"), Similarity(width=4, percent=85)
    )


def likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under subword and word models. A seventh of the ids are held out."""
    piece_model = PieceModel.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    scored = score_likelihood(
        read_table(spark, sf_dir, "documents"), piece_model, training=~in_fold(7, 2)
    )
    return scored.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document piece."""
    return pack_documents(read_table(spark, sf_dir, "documents"), word_encoder()).drop(
        "text_hash"
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token ids of the packed sequences, padded to 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    encoder = word_encoder()
    return build_sequences(docs, pack_documents(docs, encoder), encoder)


def _compute_digests(events: DataFrame, *keys: str) -> DataFrame:
    formatted = col("formatted")
    parts = format_conversations(events).withColumn(
        "turns", DEFAULT_TEMPLATE.parse(formatted)
    )
    transcript = array_join(
        transform(
            "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
        ),
        "",
    )
    masked = array_join(DEFAULT_TEMPLATE.masked_texts(formatted, col("loss_spans")), "")

    def hash_parts(col_name: str) -> Column:
        return sha2(
            array_join(
                sort_array(collect_list(struct("part", col_name)))[col_name], ""
            ),
            256,
        )

    parsed = parts.withColumns({"transcript": transcript, "masked": masked})
    return parsed.groupBy(*keys).agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_parts("transcript").alias("turns_sha256"),
        F.sum(length("masked")).alias("loss_chars"),
        hash_parts("masked").alias("loss_sha256"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
