"""Left-to-right byte-pair encoding (BPE) of a single word, without a priority queue.

Two tokens are *compatible* if BPE-encoding their concatenation yields exactly those two tokens. A
token sequence is the encoding of its text if and only if all adjacent pairs are compatible
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The encoder therefore greedily
takes the longest token compatible with the previous one, and backtracks when there is none. Only
one valid sequence can end at a position, so failed positions are never retried and encoding runs
in linear time.
"""

import math

import ahocorasick

_PAIR_CACHE_SIZE = 400_000


class BacktrackingEncoder:
    """BPE encoder for a given vocabulary. Higher scores merge first; ties go to the leftmost pair."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        self._scores = scores
        self._start = max(ids.values()) + 1
        self._pieces = [""] * (self._start + 1)
        self._shorter = [-1] * self._start
        self._matcher = ahocorasick.Automaton()
        for piece, token in ids.items():
            self._pieces[token] = piece
            prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self._shorter[token] = next(
                (ids[prefix] for prefix in prefixes if prefix in ids), -1
            )
            self._matcher.add_word(piece, (len(piece) - 1, token))
        self._matcher.make_automaton()
        self._lengths = list(map(len, self._pieces))
        self._compatible: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a word. Every character must be in the vocabulary."""
        if len(self._compatible) > _PAIR_CACHE_SIZE:
            self._compatible.clear()
        lengths = self._lengths
        next_prefix = self._shorter
        pair_cache = self._compatible
        size = len(word)
        longest_match = [-1] * (size + 1)
        # Matches are ordered by end position, so the longest match at each start is written last.
        for last, (offset, token) in self._matcher.iter(word):
            longest_match[last - offset] = token

        failed = bytearray(size // 8 + 1)
        tokens = []
        previous = self._start
        position = 0
        token = longest_match[0]
        while position < size:
            if token < 0:
                failed[position >> 3] |= 1 << (position & 7)
                position -= lengths[previous]
                token = next_prefix[tokens.pop()]
                previous = tokens[-1] if tokens else self._start
                continue
            end = position + lengths[token]
            if failed[end >> 3] >> (end & 7) & 1:
                is_valid = False
            elif (
                is_valid := pair_cache.get(pair_key := previous * self._start + token)
            ) is None:
                is_valid = pair_cache[pair_key] = self._merges_back(previous, token)
            if is_valid:
                tokens.append(token)
                previous = token
                position = end
                token = longest_match[end]
            else:
                token = next_prefix[token]
        return tokens

    def _merges_back(self, left: int, right: int) -> bool:
        """Check compatibility by re-running BPE on two tokens, failing on any cross-boundary merge."""
        get_score, no_merge = self._scores.get, -math.inf
        boundary = self._lengths[left]
        parts = [*self._pieces[left], *self._pieces[right]]
        scores = [
            get_score(first + second, no_merge)
            for first, second in zip(parts, parts[1:])
        ]
        while scores and (best := max(scores)) > no_merge:
            idx = scores.index(best)
            if idx + 1 == boundary:
                return False
            boundary -= idx < boundary
            parts[idx] += parts.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(parts[idx - 1] + parts[idx], no_merge)
            if idx < len(scores):
                scores[idx] = get_score(parts[idx] + parts[idx + 1], no_merge)
        return boundary <= 1 and len(parts) == boundary + 1
