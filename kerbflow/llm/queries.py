"""Queries that run each operator with production settings on the full tables of a data directory.

Queries that can be expressed in SQL have a DuckDB equivalent in a sibling file of the same name.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kerbflow.llm.backoff import score_corpus
from kerbflow.llm.decontamination import find_contamination
from kerbflow.llm.language_id import fit_language_id, identify_languages
from kerbflow.llm.near_duplicates import jaccard_join
from kerbflow.llm.pieces import decode_pieces, encode_pieces
from kerbflow.llm.prefix_forest import build_forest, find_nearest_neighbours
from kerbflow.llm.sampling import is_held_out
from kerbflow.llm.secret_scan import PATTERN_KINDS, scan_secrets
from kerbflow.llm.tables import read_corpus_table, resolve_tokenizer_path
from kerbflow.llm.token_counts import count_tokens
from kerbflow.llm.token_store import TokenStore
from kerbflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from kerbflow.sources.scratch import Scratch

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 100


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a leave-one-out trigram model of the corpus."""
    return score_corpus(_read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly linked documents."""
    clusters = jaccard_join(_read_documents(spark, data_dir)).classes()
    return clusters.select("doc_id", "class_id", "n_links")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for every hundredth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(build_forest(vectors), queries)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, excluding the held-out split."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item and the amount of overlap."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether its label was held out from training."""
    docs = _read_documents(spark, data_dir)
    predicted = identify_languages(docs, fit_language_id(docs.where(~is_held_out())))
    held_out = is_held_out().alias("held_out")
    return predicted.select(
        "doc_id", held_out, "lang_pred", "score", "runner_up", "ambiguous"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a compressed store, then read back and checksum each document."""
    store = TokenStore(spark, Scratch(spark).path)
    store.write(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.read(packed=True).select("doc_id", "start", "n_tokens", checksum)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag whether it exceeds the context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of their decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(_read_documents(spark, data_dir), model_path, packed=True)
    return decode_pieces(encoded, model_path).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind, but never the secret values."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda span: span.kind == kind)

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("secrets", lambda span: ~span.confirmed)
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        (size("secrets") - size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        backoff_scores,
        benchmark_contamination,
        document_languages,
        near_duplicate_classes,
        nearest_embeddings,
        piece_round_trip,
        secret_spans,
        stored_token_ids,
        token_counts,
        toxicity_scores,
    )
}


def get_query_sql(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Return the SQL for a query that has a SQL file. It expects views named after the tables."""
    shared_file, query_file = (
        files(__package__) / f"{name}.sql" for name in ("words", query.__name__)
    )
    return f"{shared_file.read_text()}SELECT * FROM (\n{query_file.read_text()})"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
