"""Compute 64-bit hashes of words, word n-grams and shingles for a chunk of texts.

A word is a sequence of Unicode letters, marks and numbers, lowercased character by character.
"""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from kerbflow.llm.ragged import Ragged, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values that maps 0 to 0."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)


def build_character_table(
    char_codes: np.ndarray, value_fn: Callable[[str], int]
) -> np.ndarray:
    """Build a lookup table indexed by code point, populated for the characters in the input."""
    table = np.bincount(char_codes).astype(np.uint64)
    unique_codes = np.flatnonzero(table)
    table[unique_codes] = [value_fn(chr(code)) for code in unique_codes]
    return table


def hash_characters(texts: pa.Array, categories: str) -> Ragged:
    """Hash each lowercased character in the given Unicode major categories, and map the rest to 0.

    Each text is padded with a 0 at both ends.
    """

    def normalize_char(character: str) -> int:
        in_categories = unicodedata.category(character)[0] in categories
        return ord(character.lower()[0]) if in_categories else 0

    padded = [f" {text} " for text in texts.to_pylist()]
    char_codes = code_points("".join(padded))
    return Ragged.of_sizes(
        mix64(build_character_table(char_codes, normalize_char))[char_codes],
        list(map(len, padded)),
    )


class Words:
    """Splits texts into words and hashes them. Any substring is hashed from two prefix sums."""

    def __init__(self, texts: pa.Array) -> None:
        chars = hash_characters(texts, "LMN")
        boundaries = np.flatnonzero(np.diff(chars.values != 0))
        self._before = boundaries[::2]
        self._last = boundaries[1::2]
        self._offsets = np.searchsorted(self._before, chars.offsets)
        self._sums = np.cumsum(chars.values * _powers(_HASH_BASE, len(chars.values)))
        self._unshift = _powers(pow(_HASH_BASE, -1, 1 << 64), len(chars.values))[
            self._before
        ]

    def hashes(self, stem_length: int | None = None) -> Ragged:
        """Hash each text's words in order, truncating them to ``stem_length`` characters if given."""
        last = (
            self._last
            if stem_length is None
            else np.minimum(self._last, self._before + stem_length)
        )
        sums = self._sums[last] - self._sums[self._before]
        return Ragged(mix64(sums * self._unshift), self._offsets)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window ``values[i:i + width]``."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = values[:num_windows].copy()
    for offset in range(1, width):
        hashes *= np.uint64(_HASH_BASE)
        hashes += values[offset : offset + num_windows]
    return hashes


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles. No set is empty.

    A text with fewer than ``width`` words yields one shingle. A text with no words yields one
    shingle hashed from its raw content, so it matches only exact duplicates.
    """
    words = Words(texts).hashes()
    padded_sizes = np.maximum(words.sizes, width)
    starts = np.cumsum(padded_sizes) - padded_sizes
    padded = np.zeros(padded_sizes.sum(), np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    for row in np.flatnonzero(words.sizes == 0):
        padded[starts[row]] = xxhash.xxh3_64_intdigest(texts[row].as_py().encode())
    shingle_counts = padded_sizes - width + 1
    shingles = mix64(
        rolling_hashes(padded, width)[concat_ranges(starts, shingle_counts)]
    )
    return Ragged.of_sizes(shingles, shingle_counts).distinct()


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
