"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many shingles found in no other set to reach the similarity threshold.
3. Link the remaining sets using the token-group matrix in `tickloom.llm.token_groups`.
4. Merge the links into connected components and join them back to the documents.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tickloom.llm.blocks import Columns, lengths_to_offsets, to_list_array, map_blocks
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import (
    DOC_KEY,
    broadcast_if_small,
    join_on_key,
    select_keyed_rows,
    select_keyed_texts,
    materialize,
)
from tickloom.llm.shingles import shingle_sets
from tickloom.llm.similarity import DEFAULT_SIMILARITY, Similarity
from tickloom.llm.token_groups import link_sets


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Assign each row to a near-duplicate component, returning (doc_id, n_shingles, component_id, n_links).

    `component_id` is the smallest id in the row's connected component, including its own, and is null only if all of
    those ids are null. `n_links` counts the other rows it links to, including exact duplicates. A text shorter than the
    shingle width forms a single shingle. Null texts and texts without words have no shingles and no links. Rows that
    share an id are treated as separate documents. Texts are never truncated, and an empty corpus produces no rows.
    """
    return _assign_components(docs, similarity, count_links=True).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate `docs` by keeping the row with the smallest id in each component, preserving all columns.

    Null ids sort last. Ties are broken by text hash and then by the other columns. Texts without words are all kept.
    """
    is_canonical = col("doc_id").eqNullSafe(col("keeper.doc_id")) & (
        col("text_hash") == col("keeper.text_hash")
    )
    linked_docs = _assign_components(docs, similarity, count_links=False).filter(
        col("keeper").isNotNull()
    )
    key_counts = linked_docs.groupBy(*DOC_KEY, is_canonical.alias("keeps_one")).count()
    duplicate_keys = materialize(
        key_counts.filter(~col("keeps_one") | (col("count") > 1)).drop("count"),
        "surplus",
    )
    keyed_rows = select_keyed_rows(docs)
    unique_rows = join_on_key(
        keyed_rows, broadcast_if_small(duplicate_keys), "left_anti"
    )
    tied_rows = join_on_key(
        keyed_rows, broadcast_if_small(duplicate_keys.filter("keeps_one")), "left_semi"
    )
    deduplicated_rows = tied_rows.groupBy(*DOC_KEY).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def _assign_components(
    docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return each row's key and `size`. Linked rows also get `n_links` and their component's smallest key, `keeper`."""
    signatures = materialize(
        _compute_signatures(docs, similarity), "shingle-signatures"
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY)
    sets = (
        signatures.filter(col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.min("row_id").alias("set_id"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        )
    )
    sets = materialize(sets, "shingle-sets")
    candidates = materialize(
        _get_candidate_tokens(docs, signatures, sets, similarity), "suspect-sets"
    )
    links = materialize(link_sets(candidates, similarity, count_links), "set-links")

    components = connected_components(
        links.select(col("set_id").alias("left"), col("root").alias("right"))
    )
    degrees = links.groupBy("set_id").agg(F.sum("linked_rows").alias("linked_rows"))
    labelled = (
        sets.join(components.withColumnRenamed("vertex", "set_id"), "set_id", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .join(degrees, "set_id", "left")
        .select(
            "digest",
            "first",
            coalesce("component", "set_id").alias("component"),
            (col("copies") - 1 + coalesce("linked_rows", lit(0))).alias("n_links"),
        )
    )

    # Spark's skew join optimization only applies between plain tables, so materialize both sides before joining.
    labelled = materialize(labelled, "linked-sets")
    canonical_keys = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("keeper")), "keepers"
    )
    return signatures.join(
        labelled.join(canonical_keys, "component"), "digest", "left"
    ).select(*DOC_KEY, "size", "keeper", "n_links")


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Summarize each row's shingle set as a `digest`, a `size` and a token sample (`witnesses`).

    The sample holds the tokens in the lowest part of the hash range. The sampling fraction is one third larger than the
    fraction of unshared tokens a set can have and still link. For most documents, counting the sampled tokens alone is
    then enough to prove that they have no links.
    """
    sample_fraction = min((100 - similarity.percent) / 75 + 0.005, 1.0)
    max_sampled_hash = int(sample_fraction * 2**64) - 2**63 - 1

    def compute_block_signatures(block: pa.RecordBatch) -> Columns:
        sets = shingle_sets(block["text"], similarity.width)
        return {name: block[name] for name in DOC_KEY} | {
            "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
            "size": [len(tokens) for tokens in sets],
            "witnesses": _token_lists(
                [tokens[tokens <= max_sampled_hash] for tokens in sets]
            ),
        }

    schema = (
        "doc_id long, text_hash long, digest binary, size long, witnesses array<long>"
    )
    return map_blocks(
        select_keyed_texts(docs), compute_block_signatures, schema
    ).withColumn("row_id", monotonically_increasing_id())


def _get_candidate_tokens(
    docs: DataFrame, signatures: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune sets using their token samples, and return all tokens of the rest as (set_id, copies, tokens)."""
    samples = signatures.groupBy("digest").agg(
        F.min("row_id").alias("set_id"), first("witnesses").alias("witnesses")
    )
    unshared_counts = (
        samples.select("set_id", explode("witnesses").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(col("holders") == 1)
        .groupBy("set_id")
        .agg(count("*").alias("private"))
    )
    is_candidate = col("size") - coalesce(
        "private", lit(0)
    ) >= similarity.needed_overlap(col("size"))
    candidates = (
        sets.join(unshared_counts, "set_id", "left")
        .filter(is_candidate)
        .select("set_id", "copies", "first.*")
    )
    texts = join_on_key(
        select_keyed_texts(docs),
        broadcast_if_small(materialize(candidates, "suspects")),
        "inner",
    )
    texts = texts.select("set_id", "copies", "text").dropDuplicates(["set_id"])

    def shingle_block(block: pa.RecordBatch) -> Columns:
        tokens = _token_lists(shingle_sets(block["text"], similarity.width))
        return {"set_id": block["set_id"], "copies": block["copies"], "tokens": tokens}

    return map_blocks(
        texts, shingle_block, "set_id long, copies long, tokens array<long>"
    )


def _token_lists(sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(tokens) for tokens in sets])
    )
