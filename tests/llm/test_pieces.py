"""Test SentencePiece encoding and decoding against the sentencepiece library."""

import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbflow.llm.backtracking import BacktrackingEncoder
from kerbflow.llm.piece_model import load_piece_model
from kerbflow.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from kerbflow.llm.queries import PIECE_MODEL, piece_round_trip
from kerbflow.llm.ragged import Ragged
from kerbflow.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_documents, table
from tests.support import make_df, rows

MODEL_PATH = resolve_tokenizer_path(PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(
    model_file=MODEL_PATH, add_bos=True, add_eos=True
)
EDGE_CASE_FRAGMENTS = [
    *"  \n\r\0▁.=-*ethin世😀�",
    " " * 15,
    "tion",
    "the",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)
IDS = st.lists(
    st.sampled_from([0, 1, 2, 35, 133, 175, 229, 259, 28705]) | st.integers(0, 31_999)
)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(load_piece_model(MODEL_PATH))


@pytest.fixture(scope="module")
def decoder():
    return PieceDecoder(load_piece_model(MODEL_PATH))


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_reference(encoder, texts):
    assert encoder.encode(
        pa.array(texts), True
    ).to_lists().to_pylist() == REFERENCE_TOKENIZER.encode(texts)


def test_encode_handles_long_runs_with_tied_scores(encoder):
    texts = [
        unit * count
        for unit in (" ", "=", "a", "the")
        for count in (*range(70), 20_001)
    ]
    assert encoder.encode(
        pa.array(texts), True
    ).to_lists().to_pylist() == REFERENCE_TOKENIZER.encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("ab"),
)
def test_backtracking_matches_naive_bpe_for_any_vocabulary(merges, word):
    scores = {"a": 0, "b": 0, **merges}
    parts = list(word)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        best = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
    assert BacktrackingEncoder(ids, scores).encode(word) == [
        ids[part] for part in parts
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(IDS, min_size=1, max_size=4))
def test_decode_matches_reference(decoder, ids):
    decoded = decoder.decode(Ragged.of_lists(pa.array(ids, pa.list_(pa.int32()))))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) if row else "" for row in ids
    ]


@pytest.mark.parametrize("given_rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip_preserves_text_and_other_columns(given_rows):
    result_df = decode_pieces(
        encode_pieces(make_documents(given_rows), MODEL_PATH), MODEL_PATH
    )
    expected = [
        (doc_id, text or "", REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in given_rows
    ]
    actual_df = result_df.select("doc_id", "decoded", "ids", "n_tokens", "score")
    assert to_multiset(actual_df) == to_multiset(
        (*row, len(row[2]), "theirs") for row in expected
    )


def test_decode_handles_null_and_unknown_ids():
    ids_df = make_df("ids array<bigint>", [(None,), ([None, 264, 2**40, -1],)])
    assert [row.decoded for row in rows(decode_pieces(ids_df, MODEL_PATH))] == [
        "",
        " ⁇  a ⁇  ⁇ ",
    ]
    assert rows(decode_pieces(make_df("ids binary", [(None,)]), MODEL_PATH)) == [
        (None, "")
    ]


def test_rejects_non_bpe_model(tmp_path):
    # Append a synthetic trainer spec that overrides the model type to unigram.
    (tmp_path / "other.model").write_bytes(
        Path(MODEL_PATH).read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="is not of the merge type"):
        load_piece_model(str(tmp_path / "other.model"))


def test_digests_match_reference_on_generated_documents(spark, sample_dir):
    expected = []
    for doc in table(sample_dir, "documents"):
        ids = REFERENCE_TOKENIZER.encode(doc.text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected.append(
            (doc.doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert to_multiset(piece_round_trip(spark, sample_dir)) == to_multiset(expected)
