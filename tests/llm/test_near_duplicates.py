"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

from pyspark.sql.functions import col, lit

from kerbflow.llm import bucket_links
from kerbflow.llm.chosen_path import (
    build_leaf_buckets,
    required_repetitions,
    shingle_set_signature,
)
from kerbflow.llm.near_duplicates import deduplicate, jaccard_join
from kerbflow.llm.queries import near_duplicate_classes
from kerbflow.llm.tasks import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    to_multiset,
    make_documents,
    random_text,
    shingles,
)
from tests.support import make_df, group_by_key, rows


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    tokens = text.split()
    for position in Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def reference_similar_pairs(input_rows: list[tuple]) -> dict[tuple[int, int], float]:
    pairs = combinations(enumerate(shingles(text) for _, text in input_rows), 2)
    similarities = {
        (i, j): len(a & b) / (len(a) + len(b) - len(a & b)) for (i, a), (j, b) in pairs
    }
    return {pair: jaccard for pair, jaccard in similarities.items() if jaccard >= 0.8}


def reference_clusters(input_rows: list[tuple]) -> list[tuple]:
    edges = reference_similar_pairs(input_rows)
    clusters = [{i} for i in range(len(input_rows))]
    for src, dst in edges:
        for i in (merged := clusters[src] | clusters[dst]):
            clusters[i] = merged
    cluster_ids = [
        min({input_rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, cluster_ids[i], len(clusters[i]), sum(i in edge for edge in edges))
        for i, (doc_id, _) in enumerate(input_rows)
    ]


def test_large_cluster_matches_brute_force_across_tiles_and_jobs(monkeypatch):
    monkeypatch.setattr(bucket_links, "SHINGLES_PER_SIDE", 900)
    cluster = [
        apply_random_edits(random_text(1, 120), seed, 1 + seed % 3)
        for seed in range(90)
    ]
    chain = [
        " ".join(random_text(2, 200).split()[start : start + 100])
        for start in range(0, 100, 8)
    ]
    boundary_cases = [
        random_text(3, 44),
        random_text(3, 54),
        random_text(4, 44),
        random_text(4, 55),
    ]
    input_rows = list(enumerate([*cluster, *chain, *boundary_cases]))
    duplicates = [(1_000 + n, cluster[0].upper()) for n in range(40)]
    join = jaccard_join(make_documents(input_rows + duplicates), bucket_limit=16)
    assert to_multiset(join.pairs()) == to_multiset(
        (*pair, jaccard)
        for pair, jaccard in reference_similar_pairs(input_rows).items()
    )
    assert 0.8 in reference_similar_pairs(input_rows).values()
    assert to_multiset(join.classes().drop("copy_of")) == to_multiset(
        reference_clusters(input_rows + duplicates)
    )


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster():
    input_rows = [
        *EDGE_CASE_ROWS,
        (9, apply_random_edits(LONG_TEXT, 0, 500)),
        (10, EDGE_CASE_ROWS[5][1]),
        (None, "alone"),
    ]
    docs = make_documents(input_rows)
    join = jaccard_join(docs)
    assert to_multiset(join.classes().drop("copy_of")) == to_multiset(
        reference_clusters(input_rows)
    )
    expected = [input_rows[i] for i in (0, 2, 3, 4, 7, 9, 10, 11, 13, 14)]
    for deduplicated_df in (join.survivors(), deduplicate(docs)):
        assert deduplicated_df.dtypes == docs.dtypes and to_multiset(
            deduplicated_df
        ) == to_multiset(make_documents(expected))


def test_deduplicates_outlier_pairs_near_large_cluster():
    cluster = [apply_random_edits(random_text(1, 120), seed, 1) for seed in range(100)]
    outliers = [
        apply_random_edits(random_text(1, 120), seed, 3) for seed in range(100, 120)
    ]
    input_rows = list(
        enumerate([*cluster, *outliers, *(f"{text} again" for text in outliers)])
    )
    expected_ids = {
        cluster_id for _, cluster_id, _, _ in reference_clusters(input_rows)
    }
    assert 10 < len(expected_ids) <= 1 + len(outliers)
    deduplicated_df = deduplicate(make_documents(input_rows), bucket_limit=8)
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        input_rows[doc_id] for doc_id in expected_ids
    )


def test_tiling_bounds_replication_and_compares_each_outlier_with_all_members():
    bucket_size = 600
    bucket_limit = 10
    outlier_ids = range(15)
    input_rows = [
        (n, n if n in outlier_ids else bucket_size) for n in range(bucket_size)
    ]
    constant_cols = {
        "bucket": 0,
        "size": bucket_size,
        "earlier": [1],
        "n_shingles": 1,
        "sketch": b"",
    }
    members = make_df("set_id bigint, component bigint", input_rows).withColumns(
        {name: lit(value) for name, value in constant_cols.items()}
    )
    assert (
        bucket_links.build_adjacent_tiles(members, bucket_limit).count()
        <= 3 * bucket_size
    )

    tile_rows = rows(bucket_links.build_unresolved_tiles(members, bucket_limit))
    compared_pairs = [
        sorted([left.set_id, right.set_id])
        for tile_parts, tile in group_by_key(
            tile_rows, lambda row: (row.first_part, row.second_part)
        ).items()
        for left, right in combinations(tile, 2)
        if {left.part, right.part} == set(tile_parts)
    ]
    assert len(tile_rows) <= 4 * bucket_size
    assert to_multiset(compared_pairs) == to_multiset(
        pair for pair in combinations(range(bucket_size), 2) if pair[0] in outlier_ids
    )


def test_splits_oversized_buckets_caused_by_shared_passage(spark):
    texts = [f"{random_text(0, 40)} {random_text(n, 30)}" for n in range(1, 401)]
    signatures = make_documents(enumerate([*texts, texts[0] + " more"])).select(
        col("doc_id").alias("set_id"),
        shingle_set_signature(col("text"), 5).alias("summary"),
    )
    members = rows(
        build_leaf_buckets(
            materialize(signatures.select("set_id", "summary.*")), 0.8, 0.9, 50
        )
    )
    buckets = [
        {row.set_id for row in group}
        for group in group_by_key(members, lambda r: r[1]).values()
    ]
    assert max(map(len, buckets)) <= 50 and any(
        {0, 400} <= bucket for bucket in buckets
    )


def test_required_repetitions_increase_with_recall_and_depth():
    assert (
        required_repetitions(0.8, 0.9, 1)
        < required_repetitions(0.8, 0.999, 1)
        < required_repetitions(0.8, 0.999, 12)
    )
    assert required_repetitions(1, 0.999, 12) == 1


def test_handles_empty_table():
    join = jaccard_join(make_documents([]))
    assert rows(join.classes()) == rows(join.pairs()) == rows(join.survivors()) == []
    assert rows(deduplicate(make_documents([]))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, sample_dir, near_duplicate_classes)
