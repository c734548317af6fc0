"""Test token counts and the token store against the tokenizers library."""

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from kerbflow.llm.queries import WORD_TOKENIZER, stored_token_ids, token_counts
from kerbflow.llm.tables import resolve_tokenizer_path
from kerbflow.llm.token_counts import count_tokens
from kerbflow.llm.token_store import TokenStore
from kerbflow.llm.tokenizer import ChunkTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents, table
from tests.support import rows

TOKENIZER_PATH = resolve_tokenizer_path(WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\xa0.,'<|JAzéİΣß1̸̌́",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer = ChunkTokenizer(resolve_tokenizer_path(request.param))
    assert tokenizer.works_by_words == (request.param == WORD_TOKENIZER)
    return tokenizer, Tokenizer.from_file(resolve_tokenizer_path(request.param))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_and_piece_counts_match_reference(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == expected
    pre_tokens, codes = tokenizer.pre_tokenize(pa.array(texts))
    piece_counts = tokenizer.count_pieces(pre_tokens).to_numpy()
    assert codes.sums(piece_counts[codes.values]).tolist() == list(map(len, expected))


@pytest.mark.parametrize("common", [1, 50, 10**7])
def test_edge_case_counts_are_independent_of_broadcast_size(common):
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        count_tokens(make_documents(EDGE_CASE_ROWS), TOKENIZER_PATH, common)
    ) == to_multiset(expected)


@pytest.mark.parametrize("common", [4, 10])
def test_long_frequent_pre_token_has_same_count_broadcast_or_shuffled(common):
    input_rows = [(n, f"{'=' * 120} {n}") for n in range(10)]
    expected = [
        (doc_id, len(text), len(reference_token_ids(text)))
        for doc_id, text in input_rows
    ]
    assert to_multiset(
        count_tokens(make_documents(input_rows), TOKENIZER_PATH, common)
    ) == to_multiset(expected)


def test_counts_match_reference_on_generated_documents(spark, sample_dir):
    sizes = [
        (d.doc_id, len(d.text.encode()), len(reference_token_ids(d.text)))
        for d in read_documents(sample_dir)
    ]
    assert to_multiset(token_counts(spark, sample_dir)) == to_multiset(
        (*row, row[2] > 2048) for row in sizes
    )


def read_documents(data_dir: str) -> list[tuple]:
    return sorted(table(data_dir, "documents"))


def test_stored_ids_match_reference_on_generated_documents(spark, sample_dir):
    expected, start = [], 0
    for doc in read_documents(sample_dir):
        ids = [*reference_token_ids(doc.text), 2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc.doc_id, start, len(ids), checksum))
        start += len(ids)
    assert sorted(rows(stored_token_ids(spark, sample_dir))) == expected


def test_stores_edge_case_rows_in_order_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store = TokenStore(session, str(tmp_path / "a store"))
    store.write(
        session.createDataFrame(make_documents(EDGE_CASE_ROWS).toArrow()),
        TOKENIZER_PATH,
        end_id=70_000,
    )
    stored_rows = sorted(rows(store.read()), key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        -8,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    expected = (
        (doc_id, [*reference_token_ids(text), 70_000])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        expected
    )
    assert len({entry.file for entry in rows(store.index())}) > 1
    subset_df = store.read(store.index().where("doc_id IN (2, 5)")).select(
        "doc_id", "ids"
    )
    assert sorted(rows(subset_df)) == [
        (2, [70_000]),
        (5, [*reference_token_ids("One"), 70_000]),
    ]
    with pytest.raises(FileExistsError):
        store.write(make_documents([]), TOKENIZER_PATH, end_id=2)


def test_frames_decompress_independently_and_dictionary_reduces_size(
    spark, sample_dir, tmp_path
):
    short_texts = {
        doc.doc_id: doc.text
        for doc in read_documents(sample_dir)
        if len(doc.text) < 1_500
    }
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_documents(short_texts.items()),
        TOKENIZER_PATH,
        end_id=2,
        dictionary_bytes=8_000,
    )
    entries, (dictionary_path,) = rows(store.index()), tmp_path.glob("*.zdict")
    assert {f"dictionary-{entry.dictionary_hash}.zdict" for entry in entries} == {
        dictionary_path.name
    }
    dictionary = zstandard.ZstdCompressionDict(dictionary_path.read_bytes())
    assert dictionary.dict_id() != 0
    size_without_dictionary = 0
    for entry in entries:
        frame = (tmp_path / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        packed_ids = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert packed_ids == struct.pack(
            f"<{entry.n_tokens}H", *reference_token_ids(short_texts[entry.doc_id]), 2
        )
        size_without_dictionary += len(
            zstandard.ZstdCompressor(write_checksum=True).compress(packed_ids)
        )
    assert sum(entry.length for entry in entries) < 0.9 * size_without_dictionary

    # Simulate corruption by truncating the dictionary file.
    dictionary_path.write_bytes(dictionary_path.read_bytes()[:-1])
    with pytest.raises(PySparkException, match="not the dictionary"):
        store.read().collect()


def test_empty_tables_return_no_rows(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents([]), TOKENIZER_PATH, end_id=2)
    assert (
        rows(store.read())
        == rows(count_tokens(make_documents([]), TOKENIZER_PATH))
        == []
    )
