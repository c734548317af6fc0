"""Cache per-word results, since most words in a corpus occur repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OFFSET_BYTES = 4


class WordCache:
    """A size-bounded cache from words to results of Arrow type ``kind``.

    Holds up to ``capacity`` bytes of words, plus those added by one lookup. Words with the lowest
    access count per byte are evicted first. Each lookup scans the whole cache, so pass words in
    large batches.
    """

    def __init__(self, kind: pa.DataType, capacity: int) -> None:
        self.kind, self._capacity = kind, capacity
        self._words = pa.array([], pa.string())
        self._results = pa.array([], kind)
        self._uses = np.zeros(0, np.int32)

    def look_up(
        self, words: pa.Array, compute: Callable[[str], object]
    ) -> tuple[pa.Array, pa.Array]:
        """Return one result per distinct word and each input word's index into those results."""
        if self._words.nbytes > self._capacity:
            self._forget_a_third()
        encoded = words.dictionary_encode()
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[dictionary_indices.drop_null().to_numpy()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )

        misses = encoded.dictionary.filter(slots < 0)
        results = pa.array(list(map(compute, misses.to_numpy(False))), self.kind)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._results = pa.concat_arrays([self._results, results])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[slots] += 1
        return self._results.take(slots), encoded.indices

    def _forget_a_third(self) -> None:
        sizes = pc.binary_length(self._words).to_numpy() + _OFFSET_BYTES
        priority_order = np.argsort(sizes / self._uses)
        retained_slots = np.sort(
            priority_order[np.cumsum(sizes[priority_order]) <= self._capacity * 2 // 3]
        )
        self._words, self._results = self._words.take(
            retained_slots
        ), self._results.take(retained_slots)
        self._uses = (self._uses[retained_slots] + 1) // 2
