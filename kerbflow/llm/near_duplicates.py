"""Near-duplicate detection and clustering with a Jaccard similarity self-join on word shingles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    col,
    count,
    first,
    inline,
    monotonically_increasing_id,
    struct,
)

from kerbflow.llm.bucket_links import (
    build_all_pairs_tiles,
    get_bucket_members,
    build_candidate_jobs,
    build_adjacent_tiles,
    build_unresolved_tiles,
    verify_candidate_pairs,
)
from kerbflow.llm.chosen_path import (
    build_leaf_buckets,
    min_matching_hashes,
    shingle_set_signature,
)
from kerbflow.llm.tasks import row_key, materialize, sanitize_text
from kerbflow.operators.graphs import connected_components
from kerbflow.sources.scratch import Scratch

_EDGES_PER_TASK = 100_000
_SET_COLUMNS = ["set_id", "fingerprint", "key", "copies"]


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of ``jaccard_join``. Documents with identical shingles share a row in ``sets``."""

    docs: DataFrame
    members: DataFrame
    sets: DataFrame
    links: DataFrame

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``copy_of`` per input row.

        A class is a cluster (connected component) of near duplicates, identified by its smallest
        document id. ``n_links`` counts the other rows that meet the threshold, including exact
        duplicates. ``copy_of`` is the smallest document id with the same shingle set.
        """
        clustered_sets = _assign_components(self.sets, self.links)
        cluster_stats = clustered_sets.groupBy("component").agg(
            F.min("key.doc_id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        link_counts = self.links.groupBy("set_id").agg(F.sum("linked").alias("linked"))
        enriched_sets = clustered_sets.join(
            materialize(cluster_stats), "component"
        ).join(link_counts, "set_id", "left")
        set_stats = enriched_sets.selectExpr(
            "fingerprint",
            "class_id",
            "class_size",
            "copies - 1 + coalesce(linked, 0) AS n_links",
            "key.doc_id AS copy_of",
        )
        doc_fingerprints = self.members.select("key.doc_id", "fingerprint")
        return doc_fingerprints.join(materialize(set_stats), "fingerprint").drop(
            "fingerprint"
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of sets once: ``doc_id``, ``other_id`` and exact ``jaccard``."""
        ids = self.sets.select("set_id", "key.doc_id")
        exploded_links = self.links.select(
            "set_id", inline(arrays_zip("partners", "similarities"))
        )
        doc_pairs = exploded_links.join(ids, "set_id").join(
            ids.toDF("partners", "other_id"), "partners"
        )
        sorted_ids = array_sort(array("doc_id", "other_id"))
        return doc_pairs.select(sorted_ids[0], sorted_ids[1], "similarities").toDF(
            "doc_id", "other_id", "jaccard"
        )

    def survivors(self) -> DataFrame:
        """Return the input row with the smallest id in each cluster, with all its columns."""
        return _select_representatives(
            self.docs, _assign_components(self.sets, self.links)
        )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    bucket_limit: int = 1024,
) -> JaccardJoinResult:
    """Link documents whose ``width``-word shingle sets meet the Jaccard similarity ``threshold``.

    Exact duplicates are collapsed first. Chosen Path hashing then generates candidate pairs, which
    are verified on their full shingle sets. There are no false positives, and a pair exactly at the
    threshold is found with probability at least ``recall``. ``bucket_limit`` is both the size below
    which a bucket is not split and the side length of the tiles that distribute a larger bucket
    across tasks; it never drops candidates.

    A text shorter than one shingle matches texts with the same words, and a text with no words
    matches its exact duplicates. Null and empty texts are treated as equal, and repeated rows count
    as exact duplicates. Null ids sort last, and ties on id are broken by a hash of the text. Empty
    input gives empty results. Other columns are ignored for matching but kept by ``survivors``.
    """
    _validate_params(threshold, recall)
    with Scratch(docs.sparkSession) as scratch:
        doc_signatures = materialize(_compute_signatures(docs, width), scratch)
        set_signatures = materialize(_distinct_sets(doc_signatures), scratch)
        buckets = build_leaf_buckets(set_signatures, threshold, recall, bucket_limit)
        tiles = build_all_pairs_tiles(
            get_bucket_members(buckets, set_signatures), bucket_limit
        )
        jobs = materialize(
            build_candidate_jobs(
                tiles, threshold, min_matching_hashes(threshold, recall)
            )
        )
        members = materialize(doc_signatures.select("key", "fingerprint"))
        sets = materialize(set_signatures.select(*_SET_COLUMNS))
    links = materialize(
        verify_candidate_pairs(jobs, _get_set_texts(docs, sets, jobs), threshold, width)
    )
    return JaccardJoinResult(docs, members, sets, links)


def deduplicate(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    bucket_limit: int = 1024,
) -> DataFrame:
    """Return the same rows as ``jaccard_join(...).survivors()`` without verifying every pair.

    A cluster of near duplicates has a quadratic number of links, but a few per member are enough to
    connect it. Oversized buckets are therefore linked through adjacent tiles first. Members outside
    the bucket's largest cluster are then compared with the whole bucket, so only pairs already in
    the same cluster are skipped.
    """
    _validate_params(threshold, recall)
    min_matches = min_matching_hashes(threshold, recall)
    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as signature_scratch:
            set_signatures = materialize(
                _distinct_sets(_compute_signatures(docs, width)), signature_scratch
            )
            buckets = build_leaf_buckets(
                set_signatures, threshold, recall, bucket_limit
            )
            tiles = build_adjacent_tiles(
                get_bucket_members(buckets, set_signatures), bucket_limit
            )
            jobs = materialize(
                build_candidate_jobs(tiles, threshold, min_matches), scratch
            )
            oversized_buckets = buckets.where(col("size") > 2 * bucket_limit)
            oversized_members = materialize(
                get_bucket_members(oversized_buckets, set_signatures), scratch
            )
            sets = materialize(set_signatures.select(*_SET_COLUMNS), scratch)

        candidate_ids = jobs.select("set_id").union(oversized_members.select("set_id"))
        texts = materialize(_get_set_texts(docs, sets, candidate_ids), scratch).hint(
            "merge"
        )
        links = materialize(
            verify_candidate_pairs(jobs, texts, threshold, width), scratch
        )
        clustered_sets = _assign_components(sets, links)

        oversized_members = oversized_members.join(
            clustered_sets.select("set_id", "component"), "set_id"
        )
        tiles = build_unresolved_tiles(oversized_members, bucket_limit)
        jobs = materialize(build_candidate_jobs(tiles, threshold, min_matches), scratch)
        if not jobs.isEmpty():
            additional_links = materialize(
                verify_candidate_pairs(jobs, texts, threshold, width), scratch
            )
            clustered_sets = _assign_components(sets, links.union(additional_links))
    return _select_representatives(docs, clustered_sets)


def _validate_params(threshold: float, recall: float) -> None:
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")


def _compute_signatures(docs: DataFrame, width: int) -> DataFrame:
    signature = shingle_set_signature(sanitize_text(), width).alias("summary")
    return docs.select(row_key().alias("key"), signature).select("key", "summary.*")


def _distinct_sets(doc_signatures: DataFrame) -> DataFrame:
    signature_columns = ["n_shingles", "tokens", "sketch", "bits"]
    deduplicated = doc_signatures.groupBy("fingerprint").agg(
        count("*").alias("copies"),
        F.min("key").alias("key"),
        *(first(name).alias(name) for name in signature_columns),
    )
    return deduplicated.withColumn("set_id", monotonically_increasing_id())


def _get_set_texts(
    docs: DataFrame, sets: DataFrame, candidate_ids: DataFrame
) -> DataFrame:
    """Return one ``text`` and the ``copies`` count for each ``set_id`` in ``candidate_ids``."""
    keys = materialize(
        sets.join(candidate_ids, "set_id", "left_semi").drop("fingerprint")
    )
    keyed_texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    # The keys scale with the corpus, so never broadcast them. A shuffle hash join avoids a sort.
    return (
        keyed_texts.join(keys.hint("shuffle_hash"), "key")
        .drop("key")
        .dropDuplicates(["set_id"])
    )


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Label each set with its connected ``component`` in the link graph."""
    vertices = sets.withColumnRenamed("set_id", "vertex")
    edges = links.selectExpr("set_id AS source", "anchor AS target")
    components = connected_components(vertices, edges, _EDGES_PER_TASK)
    return materialize(components.withColumnRenamed("vertex", "set_id"))


def _select_representatives(docs: DataFrame, clustered_sets: DataFrame) -> DataFrame:
    representative_keys = clustered_sets.groupBy("component").agg(
        F.min("key").alias("key")
    )
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )
