"""Pipeline that converts a raw corpus into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. Every stage except the last
preserves its input columns, including any extra ones. All stages accept an empty corpus.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.corpus import materialize
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.language import fit_language_identifier, filter_by_language_score
from tickloom.llm.packing import pack_documents
from tickloom.llm.plans import read_table, word_encoder
from tickloom.llm.secrets import redact_secrets
from tickloom.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly outside the corpus's labelled languages.

    Filtering depends only on the text, even if the id or label is null, so duplicate rows get the same result.
    """
    return filter_by_language_score(docs, fit_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null ids sort last, and identical rows are reduced to one. Rows whose text is null or has no words are all kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the dataset's benchmark. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. No rows are dropped, and null text remains null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per segment. Null text yields only the EOS token."""
    return pack_documents(docs, word_encoder()).drop("text_hash")


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the dataset's documents. Each result is written under `spark.checkpoint.dir` and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From a raw corpus to packed training sequences."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.dataset).write.parquet(options.output)
