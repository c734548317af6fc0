"""Tokenize chunks of texts with the Hugging Face ``tokenizers`` library."""

import re
import string
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbflow.llm.memo import WordCache
from kerbflow.llm.ragged import Ragged

TOKENIZER_CHUNK_BYTES = 1 << 23

_CACHE_BYTES = 16_000_000
_TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
_OTHER, _SPACE, _PUNCTUATION, _SMALL, _CAPITAL = range(5)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(_TRAILING_PUNCTUATION, _PUNCTUATION),
    **dict.fromkeys(string.ascii_lowercase, _SMALL),
    **dict.fromkeys(string.ascii_uppercase, _CAPITAL),
}
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))

# Latin, Greek and Cyrillic letters. No Unicode normalization form composes two of them.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = "".join(
    f"Thé{mark} It's  aß{mark}{mark}BΣ 12"
    for mark in _TRAILING_PUNCTUATION + string.whitespace
)


class ChunkTokenizer:
    """Matches the wrapped tokenizer's output, without adding special tokens, truncating or padding.

    Many tokenizers ignore case and whitespace and never merge a word with trailing punctuation.
    For those, each distinct word is tokenized once and cached. Others are called once per text.
    """

    def __init__(self, path: str) -> None:
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self.vocabulary_size = self._library.get_vocab_size()
        self._added = {
            token.content for token in self._library.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or 'a^'})"
        )
        self._known_ids = WordCache(pa.binary(), _CACHE_BYTES)
        self._known_pre_tokens = WordCache(pa.list_(pa.string()), _CACHE_BYTES)

        # Fast path: a word of plain letters is one pre-token and can be normalized letter by letter.
        letter_pre_tokens = {
            letter: self._pre_tokens(f"a{letter}a") for letter in _LETTERS
        }
        normalized_letters = {
            letter: tokens[0][1:-1]
            for letter, tokens in letter_pre_tokens.items()
            if len(tokens) == 1
        }
        self._spelling = str.maketrans(normalized_letters)
        self._plain_letters = frozenset(normalized_letters)

        probes = [
            _PROBE_TEXT,
            "".join(f"x{token}, {token.swapcase()}" for token in longest_first),
        ]
        words, _ = self._cut_into_words(pa.array(probes))
        per_word_ids = b"".join(map(self._word_ids, words.to_pylist()))
        self.works_by_words = per_word_ids == b"".join(map(self._ids, probes))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        tokenize_fn = self._word_ids if self.works_by_words else self._ids
        ids, indices = self._by_word(texts, self._known_ids, tokenize_fn)
        return Ragged.of_bytes(ids.take(indices.values), "<u4").joined(indices.offsets)

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, Ragged]:
        """Return the distinct pre-tokens across all texts, and each text as indices into them."""
        tokenize_fn = self._word_pre_tokens if self.works_by_words else self._pre_tokens
        token_lists, indices = self._by_word(texts, self._known_pre_tokens, tokenize_fn)
        encoded = token_lists.flatten().dictionary_encode()
        codes_by_word = Ragged.of_sizes(
            encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy()
        )
        return encoded.dictionary, codes_by_word.take(indices.values).joined(
            indices.offsets
        )

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the subword tokens that the model produces for each pre-token."""
        tokenize_fn = self._library.model.tokenize
        counts = [
            1 if text in self._added else len(tokenize_fn(text))
            for text in pre_tokens.to_pylist()
        ]
        return pa.array(counts, pa.int64())

    def _by_word(
        self, texts: pa.Array, cache: WordCache, tokenize_fn: Callable[[str], object]
    ) -> tuple[pa.Array, Ragged]:
        """Return ``tokenize_fn`` results, per word if supported, and each text's indices into them."""
        if not self.works_by_words:
            text_offsets = np.arange(len(texts) + 1)
            return pa.array(map(tokenize_fn, texts.to_pylist()), cache.kind), Ragged(
                text_offsets[:-1], text_offsets
            )
        words, offsets = self._cut_into_words(texts)
        results, indices = cache.look_up(words, tokenize_fn)
        return results, Ragged(indices.to_numpy(), offsets)

    def _cut_into_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words and trailing punctuation, and return them with per-text offsets.

        Splits occur only at ASCII characters, and an uppercase letter is lowercased only when the
        next character is ASCII. This keeps combining marks attached and composition unchanged.
        """
        utf8 = Ragged.of_bytes(texts, np.uint8)
        classes = np.frombuffer(
            utf8.values.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        uppercase_positions = np.flatnonzero(
            (classes[:-1] == _CAPITAL) & (utf8.values[1:] < 128)
        )
        # Added tokens are case-sensitive, so preserve case in any text that may contain one.
        preserve_case = pc.match_substring_regex(
            texts, self._added_pattern.pattern, ignore_case=True
        )
        text_indices = np.searchsorted(utf8.offsets, uppercase_positions, "right") - 1
        lowercased = utf8.values.copy()
        lowercased[
            uppercase_positions[~np.asarray(preserve_case)[text_indices]]
        ] += ord("a") - ord("A")

        is_boundary = utf8.opens_run(classes == _SPACE)
        is_boundary[1:] |= (classes[:-1] >= _SMALL) & (classes[1:] == _PUNCTUATION)
        starts = np.flatnonzero(is_boundary)
        is_word = classes[starts] != _SPACE
        words = (
            Ragged(lowercased, np.append(starts, len(lowercased)))
            .to_bytes()
            .filter(is_word)
        )
        return words.view(pa.string()), np.searchsorted(starts[is_word], utf8.offsets)

    def _word_ids(self, word: str) -> bytes:
        if not self._plain_letters.issuperset(word):
            return self._ids(word)
        subwords = self._library.model.tokenize(word.translate(self._spelling))
        return _pack_ids([subword.id for subword in subwords])

    def _word_pre_tokens(self, word: str) -> tuple[str, ...]:
        if not self._plain_letters.issuperset(word):
            return self._pre_tokens(word)
        return (word.translate(self._spelling),)

    def _ids(self, text: str) -> bytes:
        return _pack_ids(self._library.encode(text, add_special_tokens=False).ids)

    def _pre_tokens(self, text: str) -> tuple[str, ...]:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        pre_tokens = []
        for part in filter(None, self._added_pattern.split(text)):
            if part in self._added:
                pre_tokens.append(part)
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            pre_tokens += (
                [token for token, _ in pre_tokenizer.pre_tokenize_str(part)]
                if pre_tokenizer
                else [part]
            )
        return tuple(pre_tokens)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
