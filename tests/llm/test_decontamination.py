"""Tests for containment search against a brute-force comparison of documents and items."""

import pyarrow as pa
import pytest
from pyspark.sql import Row

from kerbflow.llm.decontamination import (
    ItemIndex,
    drop_contaminated,
    find_contamination,
)
from kerbflow.llm.queries import benchmark_contamination
from kerbflow.llm.words import build_shingle_sets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    to_multiset,
    make_documents,
    random_text,
    shingles,
    words,
)
from tests.support import rows

BENCHMARK_ITEMS = [
    *((size, random_text(size, size)) for size in (5, 6, 14, 24, 60, 700)),
    (14, random_text(14, 14)),
    (None, "is there twice, word for word"),
    (0, "one"),
    (1, None),
    (2, "?!"),
]
CONTAMINATED_DOCS = [
    (7, f"{LONG_TEXT} {random_text(5, 5)}. {random_text(14, 14).upper()}"),
    (20, random_text(24, 14)),
    (21, random_text(24, 13)),
    (22, random_text(700, 700).replace("w1", "x", 20)),
    (None, f"{random_text(60, 60)}\n{random_text(6, 6)}"),
]


def items(input_rows):
    return make_documents(input_rows).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_matches_brute_force_across_item_and_document_sizes(block_bytes):
    item_shingles = [
        (item_id, shingles(text))
        for item_id, text in set(BENCHMARK_ITEMS)
        if words(text)
    ]
    overlaps = [
        (
            doc_id,
            item_id,
            len(item & document),
            len(item),
            len(item & document) / len(item),
        )
        for doc_id, document in (
            (doc_id, shingles(text))
            for doc_id, text in EDGE_CASE_ROWS + CONTAMINATED_DOCS
        )
        for item_id, item in item_shingles
    ]
    matches_df = find_contamination(
        make_documents(EDGE_CASE_ROWS + CONTAMINATED_DOCS),
        items(BENCHMARK_ITEMS),
        block_bytes=block_bytes,
    )
    assert (20, 24, 10, 20, 0.5) in overlaps
    assert to_multiset(matches_df) == to_multiset(
        row for row in overlaps if row[-1] >= 0.5
    )


def test_meets_target_recall_at_threshold_in_long_document():
    item_rows = [
        Row(item_id=seed, text=random_text(seed, 20)) for seed in range(1, 1001)
    ]
    document = " ".join(
        [LONG_TEXT, *(random_text(item.item_id, 12) for item in item_rows)]
    )
    match_counts = {
        recall: len(
            ItemIndex(item_rows, 0.5, 5, recall).search(pa.array([document]))[0]
        )
        for recall in (0.5, 0.99)
    }
    assert 500 <= match_counts[0.5] < 990 <= match_counts[0.99]


def test_shared_template_yields_no_candidates_but_counts_toward_overlap():
    template = random_text(9_000, 13)
    item_rows = [
        Row(item_id=seed, text=f"{template} {random_text(seed, 11)}")
        for seed in range(1, 1001)
    ]
    texts = [
        f"{template} alone",
        *(f"{template} {random_text(seed, 1)}" for seed in range(1, 51)),
    ]
    index = ItemIndex(item_rows, 0.5, 5, 0.999)
    candidates = dict(index.candidates(build_shingle_sets(pa.array(texts), 5)))
    assert 0 not in candidates and max(map(len, candidates.values())) < 5
    for seed, matches in enumerate(index.search(pa.array(texts[1:])).to_pylist(), 1):
        assert {"item_id": seed, "shared": 10, "item_shingles": 20} in matches


@pytest.mark.parametrize(
    "threshold, template_words, own_words", [(0.5, 14, 10), (0.28, 11, 18)]
)
def test_shared_template_at_threshold_matches_all_items(
    threshold, template_words, own_words
):
    template = random_text(9_000, template_words)
    item_rows = [
        Row(item_id=n, text=f"{template} {random_text(n, own_words)}")
        for n in range(1, 101)
    ]
    index = ItemIndex(item_rows, threshold, 5, 0.999)
    assert len(index.search(pa.array([f"{LONG_TEXT} {template}"]))[0]) == len(item_rows)


def test_drops_only_contaminated_rows():
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] not in (5, 6)] + [
        CONTAMINATED_DOCS[2]
    ]
    decontaminated_df = drop_contaminated(
        make_documents(EDGE_CASE_ROWS + CONTAMINATED_DOCS), items(BENCHMARK_ITEMS)
    )
    assert to_multiset(decontaminated_df) == to_multiset(make_documents(clean_rows))


def test_handles_empty_tables():
    assert rows(find_contamination(make_documents([]), items(BENCHMARK_ITEMS))) == []
    assert rows(find_contamination(make_documents(CONTAMINATED_DOCS), items([]))) == []
    assert drop_contaminated(
        make_documents(CONTAMINATED_DOCS), items([])
    ).count() == len(CONTAMINATED_DOCS)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir, benchmark_contamination)
