"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from kerbflow.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, which may have additional columns:

    ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
    ``benchmark`` (item_id, text) or ``embeddings`` (vec_id, embedding).
    """
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The file is read on the driver and broadcast, so executors do not need access to it.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
