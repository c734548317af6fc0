"""Count tokens without producing token ids, by counting pieces once per distinct pre-token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    octet_length,
)

from kerbflow.llm.tasks import (
    Columns,
    chunked_udf,
    chunk_slices,
    select_id_and_text,
    map_batches,
    broadcast_model,
    materialize,
)
from kerbflow.llm.tokenizer import TOKENIZER_CHUNK_BYTES, ChunkTokenizer

_SLOT_BYTES = 32
_PARTIAL_COUNTS_SCHEMA = (
    "common_tokens long, rare array<struct<pre_token: string, uses: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_slots: int = 2_000_000
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` and ``n_tokens``, matching the tokenizer.

    Each document's pre-token frequencies are joined to the piece counts of the corpus's distinct
    pre-tokens. Pre-tokens with a relative frequency of at least ``1 / broadcast_slots`` per 32
    bytes of length are broadcast and summed map-side; they fit in ``32 * broadcast_slots`` bytes.
    Only the remaining rare pre-tokens are shuffled, so that join has no hot keys. The split does
    not affect the counts.

    A null or empty text has 0 bytes and 0 tokens. Each input row produces one output row, even with
    a null or duplicate id, and an empty input gives an empty result. Other columns are ignored.
    """
    tokenizer = broadcast_model(docs.sparkSession, ChunkTokenizer(tokenizer_path))
    texts = select_id_and_text(docs)
    vocabulary = materialize(_count_pre_token_pieces(texts, tokenizer))
    total_occurrences = vocabulary.agg(F.sum("uses")).first()[0] or 0
    slots = ceil(octet_length("pre_token") / _SLOT_BYTES)
    is_common = col("uses") >= slots * (total_occurrences / broadcast_slots)

    common_vocab = broadcast_model(
        docs.sparkSession, vocabulary.where(is_common).toArrow().combine_chunks()
    )
    partial_counts = materialize(
        _join_common_pre_tokens(texts, tokenizer, common_vocab)
    )
    rare_vocab = vocabulary.where(~is_common).select("pre_token", "pieces")
    rare_pre_tokens = partial_counts.select("row", inline("rare")).join(
        rare_vocab, "pre_token"
    )
    rare_sums = rare_pre_tokens.groupBy("row").agg(
        expr("sum(uses * pieces) AS rare_tokens")
    )
    return partial_counts.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + nvl(rare_tokens, 0) AS n_tokens"
    )


def _count_pre_token_pieces(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus frequency (``uses``) and piece count."""

    def count_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], TOKENIZER_CHUNK_BYTES):
                pre_tokens, codes = tokenizer.value.pre_tokenize(batch["text"][chunk])
                yield {"pre_token": pre_tokens, "uses": np.bincount(codes.values)}

    count_pieces_udf = chunked_udf(
        lambda pre_tokens: tokenizer.value.count_pieces(pre_tokens), "long"
    )
    chunk_counts = map_batches(
        texts.select("text"), count_occurrences, "pre_token string, uses long"
    )
    corpus_counts = chunk_counts.groupBy("pre_token").agg(F.sum("uses").alias("uses"))
    return corpus_counts.withColumn("pieces", count_pieces_udf("pre_token"))


def _join_common_pre_tokens(
    texts: DataFrame, tokenizer: Broadcast, common_vocab: Broadcast
) -> DataFrame:
    """Return each document's ``row`` id, common token count and rare pre-token frequencies."""

    def compute_partial_counts(chunk: pa.Array) -> pa.Array:
        pre_tokens, codes = tokenizer.value.pre_tokenize(chunk)
        distinct_codes, frequencies = codes.counted()
        vocab_indices = pc.index_in(pre_tokens, common_vocab.value["pre_token"])
        piece_counts = (
            common_vocab.value["pieces"]
            .take(vocab_indices)
            .fill_null(-1)
            .to_numpy()[distinct_codes.values]
        )
        rare_codes = distinct_codes.where(piece_counts < 0)
        rare_entries = {
            "pre_token": pre_tokens.take(rare_codes.values),
            "uses": frequencies[piece_counts < 0],
        }
        rare_lists = pa.ListArray.from_arrays(
            rare_codes.offsets, pa.record_batch(rare_entries).to_struct_array()
        )
        common_sums = distinct_codes.sums(frequencies * np.maximum(piece_counts, 0))
        return pa.record_batch(
            {"common_tokens": common_sums, "rare": rare_lists}
        ).to_struct_array()

    partial_counts = chunked_udf(
        compute_partial_counts, _PARTIAL_COUNTS_SCHEMA, TOKENIZER_CHUNK_BYTES
    )("text")
    return texts.withColumn("sums", partial_counts).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "sums.*",
    )
