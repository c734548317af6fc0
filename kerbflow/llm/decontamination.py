"""Detect benchmark items in documents using MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so no single signature length
works for all sizes. As in LSH Ensemble (Zhu et al., 2016), items and documents are therefore
partitioned by size, here in powers of two, and each pair of partitions uses the length required by
its worst case. Signatures are one-permutation MinHash: the minimum shingle hash in each of
``2 ** bits`` bins. An item is a candidate if it contains one of the document's MinHash values, and
every candidate is verified against the document's full shingle set.

Items often share boilerplate, such as "which of the following is", which would make them all
candidates wherever it occurs. These shingles are excluded from the index, but always fewer per item
than a match requires, and signatures are lengthened to preserve recall. Verification still counts
them.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, inline, inline_outer, lit, struct

from kerbflow.llm.ragged import Ragged, concat_ranges
from kerbflow.llm.tasks import (
    chunked_udf,
    chunk_slices,
    row_key,
    broadcast_model,
    materialize,
    sanitize_text,
)
from kerbflow.llm.words import build_shingle_sets

_TEMPLATE_ITEM_THRESHOLD = 16
_MATCH_TYPE = pa.struct(
    {"item_id": "int64", "shared": "int64", "item_shingles": "int64"}
)
_MATCHES_SCHEMA = "array<struct<item_id: long, shared: long, item_shingles: long>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    width: int = 5,
    recall: float = 0.999,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Find documents that contain at least ``threshold`` of an item's ``width``-word shingles.

    ``items`` has ``item_id`` and ``text``. Returns one row per matching document and item, with
    ``doc_id``, ``item_id``, ``shared``, ``item_shingles`` and their ratio, ``containment``. There
    are no false positives, and an item exactly at the threshold is found with probability at least
    ``recall``. Items are broadcast in blocks of ``block_bytes`` of text, each requiring one scan of
    the documents; the documents are never shuffled.

    Null, empty and wordless texts never match, on either side. An item shorter than a shingle
    matches only a document with exactly the same words. Items are deduplicated, while duplicate
    documents each produce their own rows. Null ids are reported as null. If either table is empty,
    so is the result. Other columns are ignored.
    """
    matches = _find_matches(docs, items, threshold, width, recall, block_bytes)
    containment = (col("shared") / col("item_shingles")).alias("containment")
    return matches.select(
        "key.doc_id", "item_id", "shared", "item_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.5,
    width: int = 5,
    recall: float = 0.999,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns.

    A clean row is kept even if it shares its id with a contaminated one.
    """
    matches = _find_matches(docs, items, threshold, width, recall, block_bytes)
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        materialize(matches.select("key").distinct()), "key", "left_anti"
    ).select("row.*")


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    threshold: float,
    width: int,
    recall: float,
    block_bytes: int,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    def match_block(block: list[Row]) -> DataFrame:
        index = broadcast_model(
            docs.sparkSession, ItemIndex(block, threshold, width, recall)
        )
        search_udf = chunked_udf(
            lambda texts: index.value.search(texts), _MATCHES_SCHEMA
        )
        results = docs.select(
            row_key().alias("key"), search_udf(sanitize_text()).alias("matches")
        )
        # A non-outer explode would add a filter on the matches, evaluating the UDF twice per text.
        matches = materialize(
            results.select("key", inline_outer("matches")).where("shared > 0")
        )
        index.destroy()
        return matches

    empty_matches = docs.select(
        row_key().alias("key"), inline(lit(None).cast(_MATCHES_SCHEMA))
    ).limit(0)
    return reduce(
        DataFrame.union,
        map(match_block, _iter_item_blocks(items, block_bytes)),
        empty_matches,
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    texts = items.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    valid_items = texts.where(col("text").rlike(r"[\p{L}\p{M}\p{N}]")).distinct()
    block, size = [], 0
    for item in valid_items.toLocalIterator():
        block.append(item)
        size += len(item.text.encode())
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


class ItemIndex:
    """Containment search index over a block of items, partitioned by shingle count."""

    def __init__(
        self, items: list[Row], threshold: float, width: int, recall: float
    ) -> None:
        self._ids = [item.item_id for item in items]
        self._threshold, self._width = threshold, width
        texts = pa.array([item.text for item in items])
        self._sets = Ragged.stacked(
            [build_shingle_sets(texts[chunk], width) for chunk in chunk_slices(texts)]
        )
        # The tolerance stops floating-point error, as in 0.28 * 25, from requiring an extra shingle.
        min_overlap = np.ceil(threshold * self._sets.sizes * (1 - 1e-12))
        indexed = _drop_boilerplate_shingles(self._sets, min_overlap - 1)
        min_overlap -= self._sets.sizes - indexed.sizes
        size_classes = np.floor(np.log2(self._sets.sizes))
        by_size = (
            np.flatnonzero(size_classes == size_class)
            for size_class in np.unique(size_classes)
        )
        self._partitions = [
            _Partition(indexed, rows, min_overlap[rows].min(), recall)
            for rows in by_size
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text."""
        documents = build_shingle_sets(texts, self._width)
        matches = [[]] * len(texts)
        for row, item_indices in self.candidates(documents):
            matches[row] = self._verified(documents[row], item_indices)
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def candidates(self, documents: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row index and candidate item indices for each document with a signature hit."""
        hits = [partition.hits(documents) for partition in self._partitions]
        for row in np.flatnonzero(sum(part_hits.sizes for part_hits in hits)):
            postings = [
                part.holders(part_hits[row])
                for part, part_hits in zip(self._partitions, hits)
            ]
            yield row, np.unique(np.concatenate(postings))

    def _verified(self, document: np.ndarray, candidates: np.ndarray) -> list[tuple]:
        sets = self._sets.take(candidates)
        overlap = sets.where(_isin_sorted(sets.values, document)).sizes
        contained = np.flatnonzero(overlap / sets.sizes >= self._threshold)
        return [
            (self._ids[candidates[idx]], overlap[idx], len(sets[idx]))
            for idx in contained
        ]


class _Partition:
    """Inverted index of similarly sized items, with signatures sized to detect ``min_overlap`` shingles."""

    def __init__(
        self, sets: Ragged, item_indices: np.ndarray, min_overlap: float, recall: float
    ) -> None:
        item_sets = sets.take(item_indices)
        order = np.argsort(item_sets.values)
        self._shingles = item_sets.values[order]
        self._items = item_sets.spread(item_indices)[order]
        # With `load` shingles per bin, the probability that one is not its bin's minimum is at most
        # load / (1 + load). An item is missed only if none of its shared shingles is a minimum.
        miss_prob = (1 - recall) ** (1 / min_overlap)
        self._bits_per_shingle = math.ceil(math.log2((1 - miss_prob) / miss_prob))

    def hits(self, documents: Ragged) -> Ragged:
        """Return each document's MinHash values that appear in the index."""
        bits = np.ceil(np.log2(documents.sizes)) + self._bits_per_shingle
        bins = documents.values >> documents.spread(
            (64 - bits.clip(1, 64)).astype(np.uint64)
        )
        signatures = documents.where(documents.opens_run(bins))
        return signatures.where(_isin_sorted(signatures.values, self._shingles))

    def holders(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of items containing the shingles, once per matching shingle."""
        starts = np.searchsorted(self._shingles, shingles)
        ends = np.searchsorted(self._shingles, shingles, "right")
        return self._items[concat_ranges(starts, ends - starts)]


def _drop_boilerplate_shingles(sets: Ragged, max_dropped: np.ndarray) -> Ragged:
    """Drop up to ``max_dropped`` high-frequency shingles from each set, most frequent first."""
    _, shingles, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    frequencies = counts[shingles]
    rank = np.argsort(np.lexsort((-frequencies, sets.owners))) - sets.spread(
        sets.offsets[:-1]
    )
    return sets.where(
        (frequencies < _TEMPLATE_ITEM_THRESHOLD) | (rank >= sets.spread(max_dropped))
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
