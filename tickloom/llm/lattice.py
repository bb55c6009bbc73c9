"""A unigram model over subword pieces that marginalises a word's probability over all of its segmentations."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tickloom.llm.blocks import lengths_to_offsets, offsets_to_segment_ids

# Words of up to this many bytes are one segment each and are batched. Longer words are processed individually, with one
# segment's edges in memory at a time. Edges may start in earlier segments, so no segmentation is lost.
SEGMENT_BYTES = 4096
_LATTICE_BYTES = 1 << 18

# Total pseudocount given to the vocabulary's existing probabilities when refitting.
_PRIOR_PIECES = 1000


@dataclass(frozen=True)
class PieceModel:
    """Natural-log piece probabilities, with the end-of-text token last, and a byte trie of the pieces.

    `branches[i]` encodes the edge into trie node `i + 1` as `256 * parent + byte`. `piece_at` holds the id of the piece
    that ends at each node, or -1. `longest` is the maximum piece length in bytes. Words are prefixed with a space.
    """

    log_probs: np.ndarray
    branches: pd.Index
    piece_at: np.ndarray
    longest: int

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> "PieceModel":
        """Normalise piece weights into a model. Missing single bytes and the end token get the minimum weight."""
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        trie: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = trie.setdefault(256 * node + byte, len(trie) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(trie) + 1, -1)
        piece_at[terminal_nodes] = np.arange(len(weights))
        all_weights = np.array([*weights.values(), min_weight])
        return cls(
            np.log(all_weights / all_weights.sum()),
            pd.Index(list(trie)),
            piece_at,
            max(map(len, weights)),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank pieces by frequency, so they are
        converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            index
            for index in range(len(processor))
            if not any(check(index) for check in special_checks)
        ]
        scores = np.array([processor.get_score(index) for index in piece_ids])
        if np.all(scores == scores.round()):
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 10)
        weights = Counter()
        for index, score in zip(piece_ids, scores):
            weights[processor.id_to_piece(index).replace("▁", " ").encode()] += np.exp(
                score
            )
        return cls.from_weights(weights)

    def refitted(self, counts: np.ndarray) -> "PieceModel":
        """Return a copy with probabilities re-estimated from `counts`, using the current ones as a smoothing prior."""
        smoothed_counts = counts + _PRIOR_PIECES * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(smoothed_counts / smoothed_counts.sum()))

    def word_log_probs(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        log_probs = np.zeros(len(words))
        for lattice in self._lattices(words):
            log_probs[lattice.words] = lattice.forward()[lattice.last_nodes]
        for word_id, data in _iter_long_words(words):
            log_probs[word_id] = self._long_forward(data)[-1]
        return log_probs

    def expected_counts(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, given the word frequencies in `weights`."""
        counts = np.zeros(len(self.log_probs))
        for lattice in self._lattices(words):
            forward = lattice.forward()
            log_joint = (
                forward[lattice.sources]
                + lattice.log_probs
                + lattice.backward()[lattice.targets]
            )
            posterior = np.exp(
                log_joint - forward[lattice.last_nodes][lattice.segments]
            )
            counts += np.bincount(
                lattice.pieces,
                posterior * weights[lattice.words][lattice.segments],
                len(counts),
            )
        for word_id, data in _iter_long_words(words):
            counts += weights[word_id] * self._long_counts(data)
        return counts

    def _long_forward(self, data: np.ndarray) -> np.ndarray:
        """Return the forward log probability at each byte position of one long word."""
        forward = np.full(len(data) + 1, -np.inf)
        forward[0] = 0
        forward_view = memoryview(forward)
        for offset in range(0, len(data), SEGMENT_BYTES):
            starts, ends, pieces = self._edges_into_segment(data, offset)
            for start, end, log_prob in zip(
                starts.tolist(), ends.tolist(), self.log_probs[pieces].tolist()
            ):
                high = forward_view[start] + log_prob
                low = forward_view[end]
                if high < low:
                    high, low = low, high
                forward_view[end] = (
                    high + math.log1p(math.exp(low - high)) if low > -math.inf else high
                )
        return forward

    def _long_counts(self, data: np.ndarray) -> np.ndarray:
        """Compute one long word's expected piece counts by propagating node posteriors backward along the edges."""
        forward = self._long_forward(data)
        counts = np.zeros(len(self.log_probs))
        posteriors = np.zeros(len(data) + 1)
        posteriors[-1] = 1
        posteriors_view = memoryview(posteriors)
        for offset in reversed(range(0, len(data), SEGMENT_BYTES)):
            starts, ends, pieces = (
                values[::-1] for values in self._edges_into_segment(data, offset)
            )
            edge_probs = np.exp(
                forward[starts] + self.log_probs[pieces] - forward[ends]
            )
            # Renormalise each node's incoming edges so that rounding errors do not accumulate along the word.
            edge_probs /= np.bincount(ends - offset, edge_probs)[ends - offset]
            for start, end, edge_prob in zip(
                starts.tolist(), ends.tolist(), edge_probs.tolist()
            ):
                posteriors_view[start] += posteriors_view[end] * edge_prob
            np.add.at(counts, pieces, posteriors[ends] * edge_probs)
        return counts

    def _edges_into_segment(
        self, data: np.ndarray, first: int
    ) -> tuple[np.ndarray, ...]:
        """Return one word's edges whose last byte is in the segment starting at `first`, sorted by end offset."""
        window_start = max(first - self.longest + 1, 0)
        window = data[window_start : first + SEGMENT_BYTES]
        starts, ends, pieces = self._edges(window, np.array([0, len(window)]))
        order = np.argsort(ends, kind="stable")
        order = order[window_start + ends[order] > first]
        return window_start + starts[order], window_start + ends[order], pieces[order]

    def _lattices(self, words: pa.Array) -> Iterator["_Lattice"]:
        """Yield batched lattices for the words that fit in one segment."""
        sizes = _encoded_sizes(words)
        short_ids = np.flatnonzero(sizes <= SEGMENT_BYTES)
        data = _encode_words(words.take(short_ids))
        all_offsets = lengths_to_offsets(sizes[short_ids])
        batch_starts = np.flatnonzero(
            np.diff(all_offsets[:-1] // _LATTICE_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(short_ids)]):
            offsets = all_offsets[start : stop + 1]
            yield self._lattice(
                data[offsets[0] : offsets[-1]],
                offsets - offsets[0],
                short_ids[start:stop],
            )

    def _lattice(
        self, data: np.ndarray, offsets: np.ndarray, word_ids: np.ndarray
    ) -> "_Lattice":
        starts, ends, pieces = self._edges(data, offsets)
        segment_ids = offsets_to_segment_ids(offsets)[starts]
        node_bounds = offsets + np.arange(len(offsets))
        sources = starts + segment_ids
        targets = ends + segment_ids
        return _Lattice(
            word_ids,
            node_bounds,
            segment_ids,
            sources,
            targets,
            pieces,
            self.log_probs[pieces],
        )

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Traverse the trie from all byte positions at once and return (starts, ends, pieces) for every match."""
        segment_ids = offsets_to_segment_ids(offsets)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        edges = []
        while len(starts):
            nodes = self.branches.get_indexer(256 * nodes + data[starts + length]) + 1
            length += 1
            pieces = self.piece_at[nodes]
            match_starts = starts[pieces >= 0]
            edges.append((match_starts, match_starts + length, pieces[pieces >= 0]))
            can_extend = (nodes > 0) & (
                starts + length < offsets[segment_ids[starts] + 1]
            )
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return tuple(map(np.concatenate, zip(*edges)))


def _encode_words(words: pa.Array) -> np.ndarray:
    return np.frombuffer(
        " ".join(["", *words.to_numpy(zero_copy_only=False)]).encode(), np.uint8
    )


def _encoded_sizes(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() + 1


def _iter_long_words(words: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index and encoded bytes of each word that does not fit in one segment."""
    for word_id in np.flatnonzero(_encoded_sizes(words) > SEGMENT_BYTES).tolist():
        yield word_id, _encode_words(words.slice(word_id, 1))


@dataclass(frozen=True)
class _Lattice:
    """A batch of segmentation lattices, with a node at each byte boundary and an edge for each matching piece.

    `words` and `node_bounds` are indexed by segment, and the other arrays by edge.
    """

    words: np.ndarray
    node_bounds: np.ndarray
    segments: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    log_probs: np.ndarray

    @property
    def last_nodes(self) -> np.ndarray:
        return self.node_bounds[1:] - 1

    def forward(self) -> np.ndarray:
        """Return each node's forward log probability, marginalised over all paths from its segment's start."""
        return self._sweep(
            self.sources, self.targets, self.targets - self.node_bounds[self.segments]
        )

    def backward(self) -> np.ndarray:
        """Return each node's backward log probability, marginalised over all paths to its segment's end."""
        return self._sweep(
            self.targets, self.sources, self.last_nodes[self.segments] - self.sources
        )

    def _sweep(
        self, sources: np.ndarray, targets: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Accumulate path log probabilities for all segments at once, in topological order.

        `depths` is the distance of each edge's target from the node where its paths begin.
        """
        node_log_probs = np.zeros(self.node_bounds[-1])
        order = np.argsort(depths * len(node_log_probs) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        depths = depths[order]
        log_probs = self.log_probs[order]
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(depths, prepend=0)), len(depths)]
        ):
            group_starts = np.flatnonzero(np.diff(targets[start:stop], prepend=-1))
            incoming_log_probs = (
                node_log_probs[sources[start:stop]] + log_probs[start:stop]
            )
            node_log_probs[targets[start + group_starts]] = np.logaddexp.reduceat(
                incoming_log_probs, group_starts
            )
        return node_log_probs
