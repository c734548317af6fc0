"""SentencePiece encoding and decoding that match the reference library's output."""

import re
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, size

from kerbflow.llm.backtracking import BacktrackingEncoder
from kerbflow.llm.memo import WordCache
from kerbflow.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    load_piece_model,
)
from kerbflow.llm.ragged import Ragged
from kerbflow.llm.tasks import chunked_udf, broadcast_model, sanitize_text

_CHUNK_BYTES = 1 << 21
_CACHE_BYTES = 10_000_000
_SPACE_MARK = "\u2581"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_path: str, add_bos_eos: bool = True, packed: bool = False
) -> DataFrame:
    """Tokenize each text, adding its token ``ids`` and token count ``n_tokens``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values. A null or
    empty text yields only the BOS and EOS ids, if enabled. Rows are encoded independently with no
    shuffle, so duplicate rows are preserved and empty input gives empty output. Existing output
    columns are overwritten; all others are kept.
    """
    encoder = broadcast_model(
        docs.sparkSession, PieceEncoder(load_piece_model(model_path))
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.value.encode(texts, add_bos_eos)
        return ids.to_bytes() if packed else ids.to_lists()

    encode_udf = chunked_udf(encode, "binary" if packed else "array<int>", _CHUNK_BYTES)
    n_tokens = octet_length("ids") / 4 if packed else size("ids")
    return docs.withColumn("ids", encode_udf(sanitize_text())).withColumn(
        "n_tokens", n_tokens.cast("long")
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the array or packed ``ids`` from ``encode_pieces`` into a ``decoded`` text column.

    Null or empty ``ids`` decode to an empty string, and each invalid UTF-8 byte becomes U+FFFD.
    Out-of-vocabulary ids and null elements map to the unknown token. The round trip is lossless,
    except that the whitespace marker U+2581 decodes to a space.
    """
    decoder = broadcast_model(
        df.sparkSession, PieceDecoder(load_piece_model(model_path))
    )

    def decode(ids: pa.Array) -> pa.Array:
        if pa.types.is_list(ids.type):
            sizes = ids.value_lengths().fill_null(0).to_numpy()
            ragged = Ragged.of_sizes(ids.flatten().fill_null(-1).to_numpy(), sizes)
        else:
            ragged = Ragged.of_bytes(ids.fill_null(b""), "<i4")
        return decoder.value.decode(ragged)

    return df.withColumn("decoded", chunked_udf(decode, "string")("ids"))


class PieceEncoder:
    """Splits texts at boundaries no piece spans and encodes each distinct word by backtracking."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        normal_ids = [token for token, kind in enumerate(model.kinds) if kind == NORMAL]
        self._ids = {model.pieces[token]: token for token in normal_ids}
        scores = {model.pieces[token]: model.scores[token] for token in normal_ids}
        self._backtracking = BacktrackingEncoder(self._ids, scores)
        self._byte_ids = [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        self._memo = WordCache(pa.binary(), _CACHE_BYTES)

        # Index the character bigrams that occur in pieces. Index 0 is for characters in no bigram.
        bigrams = {
            bigram for piece in self._ids for bigram in pairwise(map(ord, piece))
        }
        alphabet = sorted({code_point for bigram in bigrams for code_point in bigram})
        self._numbers = np.zeros(0x110000, np.uint16)
        self._numbers[alphabet] = np.arange(1, len(alphabet) + 1)
        self._numbers[ord(" ")] = self._numbers[ord(_SPACE_MARK)]
        self._apart = np.ones((len(alphabet) + 1,) * 2, bool)
        self._apart[tuple(self._numbers[np.array(list(bigrams))].T)] = False

    def encode(self, texts: pa.Array, add_bos_eos: bool) -> Ragged:
        """Return the token ids for each text."""
        words, offsets = self._cut(texts)
        encodings, indices = self._memo.look_up(words, self._encode_word)
        ids = Ragged.of_bytes(encodings.take(indices), "<i4").joined(offsets)
        if not add_bos_eos:
            return ids
        boundaries = np.repeat(ids.offsets, 2)[1:-1]
        special_ids = np.tile([self._model.begin_id, self._model.end_id], len(ids))
        return Ragged.of_sizes(
            np.insert(ids.values, boundaries, special_ids), ids.sizes + 2
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        prefix = " " if self._model.adds_space else ""
        strings = [text and prefix + text for text in texts.to_pylist()]
        joined = "".join(strings)
        char_indices = self._numbers[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        text_starts = np.cumsum([0, *map(len, strings)])
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = self._apart[char_indices[:-1], char_indices[1:]]
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)
        utf8 = np.frombuffer(joined.encode() + b"\0", np.uint8)
        words = Ragged(
            utf8, np.flatnonzero(utf8 & 0xC0 != 0x80)[word_starts]
        ).to_bytes()
        return words.view(pa.string()), np.searchsorted(word_starts, text_starts)

    def _encode_word(self, word: str) -> bytes:
        escaped = word.replace(" ", _SPACE_MARK)
        if escaped[0] in self._ids:
            ids = self._backtracking.encode(escaped)
        else:
            ids = [self._byte_ids[byte] for byte in escaped.encode()]
        return struct.pack(f"<{len(ids)}i", *ids)


class PieceDecoder:
    """Decodes token ids to text by concatenating each token's bytes."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [
            _piece_to_bytes(piece, kind, model)
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        kinds = np.array(model.kinds)
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._invalid_byte_id = model.pieces.index("<0xFF>")
        self._is_control = kinds == CONTROL
        self._continues = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        has_leading_space = np.array(
            [piece.startswith(_SPACE_MARK) for piece in model.pieces]
        )
        self._has_added_space = has_leading_space & model.adds_space

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        in_vocab = (ids.values >= 0) & (ids.values < len(self._surfaces))
        tokens = np.where(in_vocab, ids.values, self._unknown_id)
        is_control = self._is_control[tokens]
        # A control token emits no text, but it still interrupts a multi-byte UTF-8 sequence.
        tokens[1:][
            is_control[:-1] & self._continues[tokens[1:]]
        ] = self._invalid_byte_id
        text_tokens = Ragged(tokens, ids.offsets).where(~is_control)
        utf8 = Ragged.of_bytes(
            self._surfaces.take(text_tokens.values), np.uint8
        ).joined(text_tokens.offsets)
        texts = []
        for row in range(len(text_tokens)):
            prefix_length = int(self._has_added_space[text_tokens[row][:1]].any())
            texts.append(_decode_utf8(utf8[row][prefix_length:].tobytes()))
        return pa.array(texts, pa.string())


def _piece_to_bytes(piece: str, kind: int, model: PieceModel) -> bytes:
    if kind == BYTE:
        return bytes.fromhex(piece[3:5])
    text = {CONTROL: "", UNKNOWN: model.unknown_text}.get(kind, piece)
    return text.replace(_SPACE_MARK, " ").encode()


def _decode_utf8(utf8: bytes) -> str:
    try:
        return utf8.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", utf8.decode(errors="surrogateescape")
        )
