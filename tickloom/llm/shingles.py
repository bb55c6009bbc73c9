"""Word shingles as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickloom.llm.blocks import extend_hash, split_words


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words yields one shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.ids]
    return [
        _distinct_shingles(hashes[start:stop], width)
        for start, stop in pairwise(words.bounds.tolist())
    ]


def _distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    width = max(min(width, len(word_hashes)), 1)
    n_shingles = len(word_hashes) - width + 1
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes = extend_hash(hashes, word_hashes[offset : offset + n_shingles])
    sorted_hashes = np.sort(hashes.view(np.int64))
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
