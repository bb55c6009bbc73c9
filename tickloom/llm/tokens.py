"""Encode text as token ids using a pretrained tokenizer file."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickloom.llm.blocks import lengths_to_offsets, concat_ranges, split_words

ID_TYPE = np.dtype("<u4")

# Limits for each encoder's cache of token ids by word.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 24


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class TextEncoder:
    """Text encoder backed by a `tokenizers` file.

    `path` must be readable from every executor. `end_id` is the end-of-document token id.

    Set `by_word` only for a tokenizer that splits on whitespace and discards it. Each distinct word is then encoded
    once, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the per-text offsets."""
        if self.by_word:
            words = split_words(texts)
            vocab_token_ids, offsets = _concat_token_ids(
                self._encode_words(words.vocabulary.to_numpy(zero_copy_only=False))
            )
            lengths = np.diff(offsets)[words.ids]
            ids = vocab_token_ids[concat_ranges(offsets[words.ids], lengths)]
            offsets = lengths_to_offsets(lengths)[words.bounds]
        else:
            ids, offsets = _concat_token_ids(self._encode(texts.to_pylist()))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _remembered(self) -> dict[str, bytes]:
        return {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            encode(list(batch), add_special_tokens=False)
            for batch in batched(texts, 1024)
        )
        return [
            np.array(encoding.ids, ID_TYPE).tobytes()
            for batch in batches
            for encoding in batch
        ]

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        cache = self._remembered
        encoded = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached_words = words[miss_indices].tolist()
        for i, word, ids in zip(
            miss_indices, uncached_words, self._encode(uncached_words)
        ):
            encoded[i] = ids
            if len(cache) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
                cache[word] = ids
        return encoded


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    byte_lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.frombuffer(b"".join(encoded), ID_TYPE), lengths_to_offsets(
        byte_lengths // ID_TYPE.itemsize
    )
