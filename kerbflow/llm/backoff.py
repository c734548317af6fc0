"""Stupid-backoff scores (Brants et al., "Large Language Models in Machine Translation", 2007).

A word's score is ``count(context + word) / count(context)`` for the longest in-document context
with a nonzero n-gram count, multiplied by ``discount`` for each backoff step. With no context the
score is the unigram relative frequency; an unseen word uses a count of one and one extra discount.

Nothing is broadcast. Each order has a count table, partitioned by 64-bit n-gram hash. Document
n-grams are exploded, joined to it partition by partition, and aggregated per document. To reduce
shuffle size, documents are batched into *blocks* of about a million words. N-grams are deduplicated
within each block, which avoids hot keys, and a block emits a single row of packed columns per
partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from kerbflow.llm.packing import pack, pack_deltas, unpack, unpack_ascending
from kerbflow.llm.ragged import Ragged, concat_ranges
from kerbflow.llm.tasks import (
    Columns,
    chunk_slices,
    select_id_and_text,
    map_batches,
    map_groups,
    materialize,
)
from kerbflow.llm.words import Words, rolling_hashes

BLOCK_BYTES = 6_000_000
WORDS_PER_SHARD = 1_000_000

_SCORES_SCHEMA = (
    "doc_id long, n_words long, log10_score double, n_backoffs long, n_unseen long"
)


@dataclass(frozen=True)
class NgramCounts:
    """One count table per n-gram order from 1 up, with ``shard``, packed ``keys`` and packed ``counts``."""

    tables: list[DataFrame]
    shards: int
    words: int


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    words_per_shard: int = WORDS_PER_SHARD,
) -> NgramCounts:
    """Count all word n-grams in a corpus, for use in scoring other documents."""
    return _count_block_ngrams(
        _build_word_blocks(docs, block_bytes), order, words_per_shard, least=1
    )


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    discount: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score documents against another corpus's n-gram counts. See ``score_corpus`` for the output."""
    return _score_blocks(
        _build_word_blocks(docs, block_bytes), model, discount, leave_out=False
    )


def score_corpus(
    docs: DataFrame,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Score each document with leave-one-out counts, so its own n-grams do not inflate its score.

    Returns ``doc_id``, ``n_words``, ``log10_score`` (summed over the words), ``n_backoffs`` (words
    not seen in their full context), ``n_unseen`` (out-of-vocabulary words) and ``perplexity``.

    A null, empty or wordless text has 0 words, a score of 0 and a null perplexity. Each input row
    produces one output row, even with a null or duplicate id; duplicate rows count as separate
    documents. Empty input returns no rows, and other columns are ignored. ``block_bytes`` and
    ``words_per_shard`` do not affect the results.
    """
    blocks = _build_word_blocks(docs, block_bytes)
    # Prune singleton n-grams: they occur in no other document, so their leave-one-out count is 0.
    return _score_blocks(
        blocks,
        _count_block_ngrams(blocks, order, words_per_shard, least=2),
        discount,
        leave_out=True,
    )


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with words dictionary-encoded per block, most frequent first."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block in chunk_slices(batch["text"], block_bytes):
                texts = batch["text"][block]
                words = Ragged.stacked(
                    [Words(texts[chunk]).hashes() for chunk in chunk_slices(texts)]
                )
                encoded = pa.array(words.values).dictionary_encode()
                by_frequency = np.argsort(-np.bincount(encoded.indices))
                yield {
                    "doc_ids": [batch["doc_id"][block].to_pylist()],
                    "n_words": [len(words.values)],
                    "sizes": [pack(words.sizes)],
                    "vocabulary": [pack(encoded.dictionary.to_numpy()[by_frequency])],
                    "words": [
                        pack(np.argsort(by_frequency)[encoded.indices.to_numpy()])
                    ],
                }

    schema = "doc_ids array<long>, n_words long, sizes binary, vocabulary binary, words binary"
    packed = map_batches(select_id_and_text(docs), encode_blocks, schema)
    return materialize(packed.withColumn("block", monotonically_increasing_id()))


def _unpack_words(block: dict) -> Ragged:
    words = unpack(block["vocabulary"])[unpack(block["words"]).view(np.int64)]
    return Ragged.of_sizes(words, unpack(block["sizes"]))


def _hash_ngrams(words: Ragged, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word position of every n-gram within document boundaries."""
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.sizes - order + 1, 0))
    return rolling_hashes(words.values, order)[starts], starts + order - 1


def _shard_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Range-partition each block's distinct n-grams and counts by hash, one row per block and shard."""

    def split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                (block,) = batch[row : row + 1].to_pylist()
                keys, counts = np.unique(
                    _hash_ngrams(_unpack_words(block), order)[0], return_counts=True
                )
                shard_ids = (keys >> 32) * np.uint64(num_shards) >> 32
                starts = np.flatnonzero(np.diff(shard_ids.view(np.int64), prepend=-1))
                parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
                yield {
                    "shard": shard_ids[starts],
                    "block": [block["block"]] * len(parts),
                    "keys": [pack_deltas(keys[part]) for part in parts],
                    "counts": [pack(counts[part]) for part in parts],
                }

    schema = "shard long, block long, keys binary, counts binary"
    return map_batches(blocks.drop("doc_ids"), split_into_shards, schema)


def _count_block_ngrams(
    blocks: DataFrame, order: int, words_per_shard: int, least: int
) -> NgramCounts:
    def merge_counts(partials: pa.RecordBatch) -> Iterator[Columns]:
        keys = np.concatenate(list(map(unpack_ascending, partials["keys"].to_pylist())))
        counts = np.concatenate(list(map(unpack, partials["counts"].to_pylist())))
        unique_keys, key_indices = np.unique(keys, return_inverse=True)
        totals = np.bincount(key_indices, counts)
        meets_min_count = totals >= least
        yield {
            "shard": partials["shard"][:1],
            "keys": [pack_deltas(unique_keys[meets_min_count])],
            "counts": [pack(totals[meets_min_count])],
        }

    total_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    num_shards = max(1, math.ceil(total_words / words_per_shard))
    schema = "shard long, keys binary, counts binary"
    tables = [
        materialize(
            map_groups(
                _shard_ngrams(blocks, n, num_shards), ["shard"], merge_counts, schema
            )
        )
        for n in range(1, order + 1)
    ]
    return NgramCounts(tables, num_shards, total_words)


def _join_counts(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    """Left-join one shard's n-grams to the count table, using 0 for unmatched keys."""
    rows = table.to_pylist()
    table_keys = np.concatenate(
        [*(unpack_ascending(row["keys"]) for row in rows), [~np.uint64(0)]]
    )
    totals = np.concatenate([*(unpack(row["counts"]) for row in rows), [np.uint64(0)]])
    counts = []
    for keys in map(unpack_ascending, ngrams["keys"].to_pylist()):
        indices = np.searchsorted(table_keys, keys)
        counts.append(pack(totals[indices] * (table_keys[indices] == keys)))
    return ngrams.select(["block", "shard"]).append_column(
        "counts", pa.array(counts, pa.binary())
    )


def _score_blocks(
    blocks: DataFrame, model: NgramCounts, discount: float, leave_out: bool
) -> DataFrame:
    joined = []
    for order, table in enumerate(model.tables, 1):
        ngrams = _shard_ngrams(blocks, order, model.shards).drop("counts")
        by_shard = ngrams.groupBy("shard").cogroup(table.groupBy("shard"))
        counts = by_shard.applyInArrow(
            _join_counts, "block long, shard long, counts binary"
        )
        joined.append(materialize(counts.withColumn("order", lit(order))))
    scorer = _BackoffScorer(len(model.tables), model.words, discount, leave_out)

    def sum_by_document(block: pa.Table, counts: pa.Table) -> pa.Table:
        sums = scorer.document_sums(
            _unpack_words(block.to_pylist()[0]), counts.sort_by("shard")
        )
        return pa.table({"doc_id": pc.list_flatten(block["doc_ids"]), **sums})

    by_block = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, joined).groupBy("block")
    )
    perplexity = expr("pow(10, try_divide(-log10_score, n_words))")
    return by_block.applyInArrow(sum_by_document, _SCORES_SCHEMA).withColumn(
        "perplexity", perplexity
    )


@dataclass(frozen=True)
class _BackoffScorer:
    order: int
    corpus_words: int
    discount: float
    leave_out: bool

    def document_sums(self, words: Ragged, joined: pa.Table) -> Columns:
        """Score every word in a block, from unigrams up, and aggregate per document."""
        corpus_sizes = np.maximum(self.corpus_words - words.sizes * self.leave_out, 1)
        counts, _ = self._counts(words, joined, 1)
        scores = np.maximum(counts, self.discount) / words.spread(corpus_sizes)
        unseen, backed_off = counts == 0, counts == 0
        for order in range(2, self.order + 1):
            context_counts = counts
            counts, ends = self._counts(words, joined, order)
            backed_off[ends] = counts[ends] == 0
            scores[ends] *= self.discount
            seen = np.flatnonzero(counts)
            scores[seen] = counts[seen] / np.maximum(
                context_counts[seen - 1], counts[seen]
            )
        return {
            "n_words": words.sizes,
            "log10_score": words.sums(np.log10(scores)),
            "n_backoffs": words.where(backed_off).sizes,
            "n_unseen": words.where(unseen).sizes,
        }

    def _counts(
        self, words: Ragged, joined: pa.Table, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of the n-gram ending at each word, and the n-gram end positions."""
        keys, ends = _hash_ngrams(words, order)
        counts = np.zeros(len(words.values), np.int64)
        if len(keys):
            # Joined counts align with the block's sorted distinct keys, so the join can omit the keys.
            packed = joined.filter(pc.field("order") == order)["counts"].to_pylist()
            ranks = np.unique(keys, return_inverse=True)[1]
            counts[ends] = np.concatenate(list(map(unpack, packed)))[ranks]
            if self.leave_out:
                doc_ngram_keys = words.owners[ends] * len(keys) + ranks
                _, inverse, doc_counts = np.unique(
                    doc_ngram_keys, return_inverse=True, return_counts=True
                )
                counts[ends] = np.maximum(counts[ends] - doc_counts[inverse], 0)
        return counts, ends
