"""Tokenize texts into words, defined as runs of letters from a single Unicode script."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tickloom.llm.blocks import lengths_to_offsets

# Unicode script names. Code 0 is reserved for non-letters and code 1 for letters of unlisted scripts.
SCRIPTS = """
    Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu Kannada
    Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han
""".split()
SCRIPT_CODES = len(SCRIPTS) + 2


@dataclass(frozen=True)
class LetterRuns:
    """The words in a batch of texts, stored as offsets into `points`, the concatenated lowercase code points.

    Text `i` starts at offset `origins[i]` and contains words `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    points: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray


def find_letter_runs(texts: pa.Array) -> LetterRuns:
    """Split `texts` into single-script words. The array must not contain nulls."""
    strings = texts.to_pylist()
    points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32)
    script_table, lower_table = _code_point_tables()
    scripts = script_table[points]
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word_start = scripts[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word_start]
    offsets = 1 + lengths_to_offsets([len(string) + 1 for string in strings])
    lengths = np.diff(boundaries)[is_word_start]
    return LetterRuns(
        lower_table[points],
        offsets,
        np.searchsorted(starts, offsets),
        starts,
        lengths,
        scripts[starts],
    )


@cache
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build script code and lowercase lookup tables by code point. A script's own vowel signs count as its letters."""
    lower_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = lower_table.tobytes().decode("utf-32-le", "surrogatepass")
    script_table = np.zeros(len(lower_table), np.uint8)
    script_pattern = regex.compile(
        "|".join(rf"(\p{{Script={name}}}+)" for name in SCRIPTS) + r"|\p{L}"
    )
    for letters in regex.finditer(r"[\p{L}\p{M}]+", characters):
        for match in script_pattern.finditer(characters, *letters.span()):
            script_table[match.start() : match.end()] = 1 + (match.lastindex or 0)
    for uppercase in regex.finditer(r"[\p{Lu}\p{Lt}]", characters):
        lower_table[uppercase.start()] = ord(uppercase[0].lower()[0])
    return script_table, lower_table
