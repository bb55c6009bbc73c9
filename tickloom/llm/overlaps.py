"""Compare two groups of token sets within a task: prune by an overlap upper bound, then verify Jaccard similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.components import find_component_roots

NO_LINKS = np.empty((3, 0), np.int64)

_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class Members:
    """The token sets in a group. `tokens` is flattened across sets, and `owners` holds each token's set index."""

    set_id: np.ndarray
    size: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, group: pa.ListScalar) -> "Members":
        """Build from an Arrow list of (set_id, size, copies, tokens) structs."""
        *metadata, tokens = group.values.flatten()
        return cls(
            *(
                column.to_numpy()
                for column in (
                    *metadata,
                    tokens.flatten(),
                    tokens.value_parent_indices(),
                )
            )
        )


def find_group_links(
    queries: Members, members: Members, vocabulary: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Link sets in `queries` to sets in `members` with a Jaccard similarity of at least `threshold_pct` percent.

    `vocabulary` is the sorted union of the tokens in `members`. Return an array with one (set_id, root, linked_rows)
    column per linked set. `root` is the representative of its connected component within this comparison.
    """
    columns = np.searchsorted(vocabulary, queries.tokens).clip(max=len(vocabulary) - 1)
    in_vocabulary = vocabulary[columns] == queries.tokens
    max_overlap = np.bincount(
        queries.owners[in_vocabulary], minlength=len(queries.size)
    )
    is_candidate = 100 * max_overlap >= threshold_pct * (
        queries.size + np.maximum(members.size.min() - max_overlap, 0)
    )
    if not is_candidate.any():
        return NO_LINKS

    in_vocabulary &= is_candidate[queries.owners]
    overlaps = _intersection_sizes(
        (
            (np.cumsum(is_candidate) - 1)[queries.owners[in_vocabulary]],
            columns[in_vocabulary],
        ),
        (members.owners, np.searchsorted(vocabulary, members.tokens)),
    )
    query_ids = queries.set_id[is_candidate]
    adjacency = 100 * overlaps >= threshold_pct * (
        queries.size[is_candidate, None] - overlaps + members.size
    )
    adjacency &= query_ids[:, None] != members.set_id

    set_ids = np.concatenate([members.set_id, query_ids])
    query_indices, member_indices = np.nonzero(adjacency)
    roots = set_ids[
        find_component_roots(
            len(members.set_id) + query_indices, member_indices, len(set_ids)
        )
    ]
    is_self_join = queries.set_id[0] == members.set_id[0]
    member_rows = queries.copies[is_candidate] @ adjacency
    query_rows = adjacency @ members.copies
    has_link = np.concatenate([member_rows, query_rows]) > 0
    # A self-join finds every link in both directions, so count only the query side.
    linked_rows = np.concatenate([member_rows * (not is_self_join), query_rows])
    return np.stack([set_ids, roots, linked_rows])[:, has_link]


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return pairwise row intersection sizes of two binary matrices in COO format (rows, columns), sorted by row."""
    is_used = np.bincount(left[1], minlength=right[1].max() + 1) > 0
    column_map = np.where(is_used, np.cumsum(is_used) - 1, -1)
    overlaps = 0
    for start in range(0, is_used.sum(), _MATRIX_COLUMNS):
        window = range(start, min(start + _MATRIX_COLUMNS, is_used.sum()))
        lhs, rhs = (
            _incidence_matrix(rows, column_map[columns], window)
            for rows, columns in (left, right)
        )
        overlaps += (lhs @ rhs.T).astype(np.int64)
    return overlaps


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, window: range
) -> np.ndarray:
    in_window = (columns >= window.start) & (columns < window.stop)
    matrix = np.zeros((rows[-1] + 1, len(window)), np.float32)
    matrix[rows[in_window], columns[in_window] - window.start] = 1
    return matrix
