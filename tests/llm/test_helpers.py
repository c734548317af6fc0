"""Tests for word hashing, column packing, sampling and grouped batch processing."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kerbflow.llm.memo import WordCache
from kerbflow.llm.packing import pack, pack_deltas, unpack, unpack_ascending
from kerbflow.llm.sampling import balanced_sample
from kerbflow.llm.tasks import map_groups, materialize
from kerbflow.llm.words import Words, build_shingle_sets
from tests.llm.corpus import shingles, words
from tests.support import rows

TEXTS = st.lists(st.text("abAÉé1世 \n,_😀", max_size=40), min_size=1, max_size=5)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words(pa.array(texts)).hashes()
    assert hashes.sizes.tolist() == [len(words(text)) for text in texts]
    tokens = [word for text in texts for word in words(text)]
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


@given(TEXTS)
def test_hashed_shingle_overlap_matches_reference(texts):
    texts = [*texts, texts[0].upper(), texts[0] + " a"]
    hashed_sets = [
        set(row)
        for row in build_shingle_sets(pa.array(texts), 5).to_lists().to_pylist()
    ]
    set_pairs = list(zip(hashed_sets, map(shingles, texts)))
    assert all(
        len(a & b) == len(ref_a & ref_b)
        for a, ref_a in set_pairs
        for b, ref_b in set_pairs
    )


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_columns_round_trip(numbers):
    values = np.array(numbers, np.uint64)
    assert unpack(pack(values)).tolist() == numbers
    assert unpack_ascending(pack_deltas(np.sort(values))).tolist() == sorted(numbers)


def test_full_cache_evicts_rare_words_and_retains_frequent_words():
    cache = WordCache(pa.string(), capacity=40)
    miss_counts = Counter()
    for i in range(40):
        chunk = ["the", f"w{i % 20}", "the"]
        results, indices = cache.look_up(
            pa.array(chunk), lambda w: miss_counts.update([w]) or w.upper()
        )
        assert results.take(indices).to_pylist() == [word.upper() for word in chunk]
    assert (miss_counts["the"], miss_counts["w15"]) == (1, 2)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    input_df = spark.range(9_000).selectExpr(
        "int(id > 0) + int(id > 500) AS label", "id"
    )
    sample = rows(balanced_sample(input_df, "id", lit(2), 120))
    assert Counter(row.label for row in sample) == {0: 1, 1: 20, 2: 20}
    assert set(
        rows(balanced_sample(input_df.repartition(3), "id", lit(2), 120))
    ) == set(sample)


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    input_df = session.range(90).selectExpr("id % 2 AS a", "id % 3 AS b")
    group_sizes = map_groups(
        input_df, ["a", "b"], lambda group: [{"size": [len(group)]}], "size long"
    )
    assert rows(group_sizes) == [(15,)] * 6


def test_materialize_preserves_session_config(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert (
        materialize(session.range(5).repartition(2)).count() == 5
        and session.conf.getAll == original_conf
    )
