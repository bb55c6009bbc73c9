"""Distributed connected components for graphs that are too large for one machine."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tickloom.llm.blocks import Columns, extend_hash, hash_buckets, map_batches
from tickloom.llm.corpus import materialize

# Number of Arrow batches of edges that a task contracts at a time (one million edges by default).
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (vertex, component) for the graph of `edges` (left, right). A component's label is one of its vertices.

    Vertices with no edge to another vertex are omitted. Uses randomised contraction (Bögeholz et al., 2020): each
    vertex takes the label with the lowest hash among the vertices it is connected to within any one task, and the
    resulting self-loops are dropped. The graph shrinks by at least a constant factor per iteration, even if it is one
    long chain. Every iteration is materialized, and the edges of high-degree vertices are reduced before the shuffle.
    """
    label_history = []
    edges = edges.select("left", "right").filter(col("left") != col("right"))
    for seed in count():
        proposals = map_batches(
            edges,
            partial(_propose_labels, seed=seed),
            "vertex long, rank long, name long",
        )
        min_rank_label = F.min(struct("rank", "name"))["name"].alias("component")
        labels = materialize(
            proposals.groupBy("vertex").agg(min_rank_label), "vertex-names"
        )
        label_history.append(labels)
        for endpoint in ("left", "right"):
            edges = _relabel_vertices(edges, endpoint, labels)
        edges = materialize(
            edges.filter(col("left") != col("right")).distinct(), "contracted-edges"
        )
        if edges.isEmpty():
            break

    components = label_history.pop()
    for labels in reversed(label_history):
        components = _relabel_vertices(labels, "component", components)
    return components


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Map each vertex in `range(num_vertices)` to the smallest one in its component, given edges (`left`, `right`)."""
    roots = np.arange(num_vertices)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _propose_labels(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[Columns]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        vertices, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        ranks = hash_buckets(
            extend_hash(vertices.view(np.uint64), np.uint64(seed << 40)), 63
        )
        order = np.argsort(ranks, kind="stable")
        roots = order[
            find_component_roots(
                *np.argsort(order)[endpoints].reshape(2, -1), len(vertices)
            )
        ]
        yield {"vertex": vertices[order], "rank": ranks[roots], "name": vertices[roots]}


def _relabel_vertices(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each vertex in `column` with its entry in `labels`, leaving unmatched vertices unchanged."""
    labels = labels.select(
        col("vertex").alias(column), col("component").alias("new_name")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .select(df.columns)
    )
