"""Load the vocabulary from a SentencePiece model file."""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import sentencepiece

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TYPE_FIELD = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class PieceModel:
    """Pieces, merge scores and piece types by token id, plus special token and prefix settings."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int
    end_id: int
    unknown_text: str
    adds_space: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a lossless BPE model with byte fallback and no text normalization.

    Raise ``ValueError`` for any other model, to avoid producing ids that differ from SentencePiece.
    """
    data = Path(path).read_bytes()
    processor = sentencepiece.SentencePieceProcessor(model_proto=data)
    sections = [
        (number, dict(_iter_protobuf_fields(body)))
        for number, body in _iter_protobuf_fields(data)
    ]
    kinds = [
        fields.get(_PIECE_TYPE_FIELD, NORMAL)
        for number, fields in sections
        if number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(sections).get(number, {})
        for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    ids = range(len(kinds))
    pieces = list(map(processor.id_to_piece, ids))
    normal_pieces = {piece for piece, kind in zip(pieces, kinds) if kind == NORMAL}
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "removes spaces": normalizer.get(_REMOVE_EXTRA_SPACES, True),
        "does not mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
        "puts spaces behind words": trainer.get(_SPACE_AS_SUFFIX),
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "merges characters that are not pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"the model {path} {' and '.join(reasons)}")
    return PieceModel(
        pieces=pieces,
        scores=list(map(processor.get_score, ids)),
        kinds=kinds,
        begin_id=processor.bos_id(),
        end_id=processor.eos_id(),
        unknown_text=processor.decode([processor.unk_id()]),
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message.

    Needed because SentencePiece does not expose the model's options.
    """
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield number, _read_varint(stream)
        else:
            yield number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    value = shift = 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value |= (byte - 0x80) << shift
        shift += 7
    return value | byte << shift
