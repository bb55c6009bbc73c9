"""Exact set similarity self-join using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, and each group stores the union of its tokens. Two groups
form a candidate pair if they share one of their members' rarest tokens. A set's overlap with a group's union is an
upper bound on its overlap with any member, so it is compared with the members only if that bound meets the threshold.
Groups within a dense cluster of near-duplicates are never compared, because their links are already known.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tickloom.llm.blocks import Columns, map_batches
from tickloom.llm.clouds import with_dense_clusters
from tickloom.llm.corpus import materialize
from tickloom.llm.overlaps import NO_LINKS, Members, find_group_links
from tickloom.llm.similarity import Similarity


def link_sets(sets: DataFrame, similarity: Similarity, count_links: bool) -> DataFrame:
    """Link similar `sets` (set_id, copies, tokens) into a spanning forest of (set_id, root, linked_rows) rows.

    Edges point from a set to `root`; the full list of pairs is never emitted. With `count_links`, a set's `linked_rows`
    sum to the total copies of all other sets it matches. Otherwise `linked_rows` is not meaningful, and looser clusters
    can be resolved without pairwise comparisons.
    """
    ranked = materialize(_sort_tokens_by_frequency(sets, similarity), "ranked-sets")
    clustered = with_dense_clusters(ranked, similarity, mutual=count_links)
    groups = materialize(_build_token_groups(clustered, similarity), "token-groups")
    hub_links = clustered.filter(col("hub").isNotNull()).select(
        "set_id", "hub", col("cloud_rows") - col("copies")
    )
    links = _compare(
        _candidate_group_pairs(groups, similarity), similarity.percent
    ).union(hub_links)
    return links.groupBy("set_id", "root").agg(
        F.sum("linked_rows").alias("linked_rows")
    )


def _sort_tokens_by_frequency(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Sort each set's `tokens` by ascending frequency, dropping sets with too few shared tokens to match another.

    Adds `size`, `anchor` and `holders` (the number of sets containing the anchor). Tokens unique to one set count
    towards its size but are dropped. The anchor is the smallest of the set's tokens with near-median frequency. This
    excludes boilerplate and document-specific edits, so near-duplicates tend to share an anchor.
    """
    postings = sets.select("set_id", explode("tokens").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    sorted_tokens = sort_array(collect_list(struct("holders", "token"))).alias("ranked")
    ranked = (
        postings.join(materialize(shared_tokens, "shared-tokens"), "token")
        .groupBy("set_id")
        .agg(sorted_tokens)
    )
    ranked = ranked.join(
        sets.select("set_id", "copies", F.size("tokens").cast("long").alias("size")),
        "set_id",
    )

    median = col("ranked")[(F.size("ranked") / 2).cast("int")].holders
    mid_freq = F.filter(
        "ranked", lambda entry: entry.holders.between(median / 2, median * 2)
    )
    anchor = array_min(
        transform(
            mid_freq,
            lambda e: struct(e.token.alias("anchor"), e.holders.alias("holders")),
        )
    )
    return ranked.filter(
        F.size("ranked") >= similarity.needed_overlap(col("size"))
    ).select(
        "set_id",
        "size",
        "copies",
        col("ranked.token").alias("tokens"),
        inline(array(anchor)),
    )


def _build_token_groups(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build the token-group matrix, with one (block, members, union) row per group.

    Sets are keyed by dense cluster, falling back to anchor, and hash-partitioned into as many groups as needed. All
    groups of a cluster share one positive block id. Every other group gets its own negative block id.
    """
    sets = sets.withColumn("family", coalesce("hub", "anchor"))
    bucket_counts = sets.groupBy("family").agg(
        ceil(F.sum(similarity.share_of_group(col("size")))).alias("spread")
    )
    joined = sets.join(
        materialize(bucket_counts.filter(col("spread") > 1), "family-spreads"),
        "family",
        "left",
    )
    bucket = pmod(xxhash64("set_id"), coalesce("spread", lit(1))).alias("part")
    member = struct("set_id", "size", "copies", "tokens")
    groups = joined.groupBy("hub", "family", bucket).agg(
        collect_list(member).alias("members")
    )
    return groups.select(
        coalesce(col("hub") + 1, -1 - array_min("members.set_id")).alias("block"),
        "members",
        sort_array(array_distinct(flatten("members.tokens"))).alias("union"),
    )


def _candidate_group_pairs(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (queries, members, union) for each pair of groups that may contain a match, including self-pairs.

    Uses prefix filtering: the rarest token shared by two matching sets must be in the prefix of both. The number of
    tokens from that position onwards bounds their overlap, and therefore the size of the other set.
    """
    size = col("size")
    n_tokens = F.size("tokens").cast("long")
    prefix_length = (n_tokens - similarity.needed_overlap(size) + 1).cast("int")
    prefixes = (
        groups.select("block", inline("members"))
        .select(
            "block",
            size,
            n_tokens.alias("n_tokens"),
            posexplode(F.slice("tokens", 1, prefix_length)),
        )
        .groupBy("block", col("col").alias("token"))
        .agg(
            F.min(size).alias("smallest"),
            F.max(similarity.largest_partner(size, col("n_tokens") - col("pos"))).alias(
                "reach"
            ),
        )
    )
    left, right = (
        prefixes.select("token", struct("block", "smallest", "reach").alias(side))
        for side in "ab"
    )
    a, b = col("a"), col("b")
    should_compare = (a.block < b.block) | ((a.block == b.block) & (a.block < 0))
    pairs = left.join(right, "token").filter(
        should_compare & (a.smallest <= b.reach) & (b.smallest <= a.reach)
    )

    # Dense clusters are on the right side, so their groups are shuffled once regardless of the number of query groups.
    return (
        pairs.select(a.block.alias("guest"), b.block.alias("block"))
        .distinct()
        .join(
            groups.select(col("block").alias("guest"), col("members").alias("queries")),
            "guest",
        )
        .join(groups, "block")
        .select("queries", "members", "union")
    )


def _compare(candidate_pairs: DataFrame, percent: int) -> DataFrame:
    def verify_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            links = [
                find_group_links(
                    Members.of(queries),
                    Members.of(members),
                    union.values.to_numpy(),
                    percent,
                )
                for queries, members, union in zip(*batch.columns)
            ]
            yield dict(
                zip(("set_id", "root", "linked_rows"), np.hstack([NO_LINKS, *links]))
            )

    return map_batches(
        candidate_pairs, verify_candidates, "set_id long, root long, linked_rows long"
    )
