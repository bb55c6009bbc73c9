"""Link the members of a large, dense cluster of near-duplicates (a `cloud`) without pairwise comparisons.

A cluster's centroid is the set of tokens found in a majority of its members. Each member is compared with the centroid
once, and the triangle inequality then guarantees links between all members close to it. This is linear in the cluster
size, even if the cluster covers a third of the corpus. The choice of centroid only affects how many links are found
this way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.corpus import materialize
from tickloom.llm.similarity import Similarity

# Approximate number of sets per anchor, sampled by hash, used to compute the centroid by majority vote.
_CENTROID_SAMPLE_SIZE = 32


def with_dense_clusters(
    sets: DataFrame, similarity: Similarity, mutual: bool
) -> DataFrame:
    """Add `hub` and `cloud_rows` columns to `sets` (set_id, size, copies, tokens, anchor, holders).

    `hub` is the member nearest to the centroid, and `cloud_rows` is the sum of the members' `copies`. Both are null
    for sets outside a cluster. If `mutual` is true, every member links to every other. Otherwise the cluster radius
    is doubled, and members are only guaranteed to link to the hub.
    """
    is_dense = col("holders") * similarity.share_of_group(col("size")) > 1
    dense_sets = sets.filter(is_dense)
    distance = (
        col("size")
        + array_size("centre")
        - 2 * array_size(array_intersect("tokens", "centre"))
    )
    excess = similarity.excess(col("size"), distance).alias("excess")
    with_centroids = dense_sets.join(
        materialize(_compute_centroids(dense_sets), "cloud-centres"), "anchor", "left"
    )
    scored_sets = materialize(
        with_centroids.select(*sets.columns, "cloud", excess), "crowded-sets"
    )

    hubs = (
        scored_sets.filter(col("excess") <= 0)
        .groupBy("cloud")
        .agg(
            F.min(struct("excess", "set_id")).alias("nearest"),
            F.sum("copies").alias("rows"),
        )
    )
    is_member = col("excess") <= (0 if mutual else -col("nearest.excess"))
    assignments = scored_sets.join(
        materialize(hubs, "cloud-hubs"), "cloud", "left"
    ).select(
        *sets.columns,
        when(is_member, col("nearest.set_id")).alias("hub"),
        when(is_member, col("rows")).alias("cloud_rows"),
    )
    return assignments.unionByName(sets.filter(~is_dense), allowMissingColumns=True)


def _compute_centroids(sets: DataFrame) -> DataFrame:
    """Return each anchor's cluster (`cloud`) and its centroid (`centre`), which is less than twice the size of a set.

    Most members of a cluster share an anchor. Members that lack that token are anchored on other tokens of the same
    centroid, so each anchor is assigned to the largest anchor group whose centroid contains it.
    """
    sampled_sets = sets.filter(
        pmod(xxhash64("set_id"), "holders") < _CENTROID_SAMPLE_SIZE
    )
    sampled_tokens = sampled_sets.groupBy(col("anchor").alias("cloud")).agg(
        sort_array(flatten(collect_list("tokens"))).alias("votes"),
        (count("*") / 2).cast("int").alias("half"),
        F.sum("holders").alias("weight"),
    )
    majority_tokens = F.filter(
        "votes", lambda token, i: token == get("votes", i + col("half"))
    )
    centroids = sampled_tokens.select(
        "cloud", "weight", array_distinct(majority_tokens).alias("centre")
    )
    candidates = centroids.select(
        struct("weight", "cloud").alias("claim"), explode("centre").alias("anchor")
    )
    anchor_clusters = candidates.groupBy("anchor").agg(
        F.max("claim")["cloud"].alias("cloud")
    )
    return anchor_clusters.join(sets.select("anchor").distinct(), "anchor").join(
        centroids.drop("weight"), "cloud"
    )
