"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the previous stage's output, and the data directory. Every stage but
the last preserves its input schema, and its output is materialized to shared storage as Parquet,
so losing an executor recomputes at most part of one stage.

Texts are never truncated, and null text is treated as empty. Rows are evaluated on their text, so
null or duplicate ids and extra columns have no effect. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbflow.llm.cli import main
from kerbflow.llm.decontamination import drop_contaminated
from kerbflow.llm.near_duplicates import jaccard_join
from kerbflow.llm.pieces import decode_pieces, encode_pieces
from kerbflow.llm.queries import PIECE_MODEL, TOXICITY_THRESHOLD, train_toxicity_model
from kerbflow.llm.secret_scan import redact_secrets
from kerbflow.llm.tables import read_corpus_table, resolve_tokenizer_path
from kerbflow.llm.tasks import select_id_and_text, materialize
from kerbflow.llm.toxicity import toxicity_probability
from kerbflow.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return docs.where(
        toxicity_probability(spark, train_toxicity_model(spark, sf_dir))
        < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Exact duplicate rows and empty texts are also deduplicated.
    """
    return jaccard_join(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` without dropping any documents."""
    return redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``ids`` and ``n_tokens``; ``lossless`` flags an exact round trip."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    round_trip_df = decode_pieces(
        encode_pieces(select_id_and_text(docs), model_path), model_path
    )
    lossless = (col("decoded") == col("text")).alias("lossless")
    return round_trip_df.select("doc_id", "n_tokens", "ids", lossless)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), scratch)
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    main({"run": run})
