"""Secret detection and redaction.

Three regex patterns flag likely secrets: ``assign``, ``access`` and ``hex``. In addition, base64
and hexadecimal candidates are decoded, and reported only if the bytes parse as a private key or a
signed token. Spans are measured in code points, are end-exclusive, and may overlap.
"""

import binascii
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from kerbflow.llm.key_formats import is_signed_token, detect_private_key_kind
from kerbflow.llm.tasks import chunked_udf, sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.ASCII
)
_MIN_VALUE_LENGTH = 8
_AWS_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile("[0-9a-f]{32,}")

_PEM_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_CIPHER_HEADERS_PATTERN = re.compile(
    r"Proc-Type: *4,ENCRYPTED\s+DEK-Info: *[\w-]+,([0-9A-F]{16,32})\s"
)
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(e[wy][\w-]{13,}+)\.[\w-]*+\.([\w-]{43,}+)", re.ASCII
)
_BASE64_LINE_PATTERN = r"[\w+/-]{60,}+"
_BASE64_PATTERN = re.compile(
    rf"(?<![\w+/-])({_BASE64_LINE_PATTERN}(?:\r?\n *{_BASE64_LINE_PATTERN})*+=*)(\r?\n *[\w+/-]++=*)?",
    re.ASCII,
)
_LONG_LINE_PATTERN = re.compile(r"\S{60,}")
_HEX_BYTES_PATTERN = re.compile(
    r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}:?){38,}[0-9A-Fa-f]{2}"
)
_URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")
_MAX_DECODE_DEPTH = 2

# Linear-time prefilter that matches every text containing a candidate and rejects most texts.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_KEYWORDS})|AKIA|-----BEGIN |[\w+/-]{{32}}|(?:[0-9A-Fa-f]{{2}}:?){{16}}"
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, confirmed: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {"kind": "string", "start": "int64", "end": "int64", "confirmed": "bool"}
)
_SCAN_CHUNK_BYTES = 1 << 22


class Span(NamedTuple):
    """The location of a secret. ``confirmed`` is true if its structure was parsed successfully."""

    kind: str
    start: int
    end: int
    confirmed: bool


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with each text's spans, sorted by start offset.

    On ties, regex matches come first, in ``PATTERN_KINDS`` order. A null or empty text has no
    spans. Rows are scanned independently in linear time without a shuffle, so duplicates are
    preserved and an empty input gives an empty result. An existing ``secrets`` column is replaced,
    and all other columns are kept.
    """

    def scan_chunk(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for index, text in _prefilter_texts(texts):
            spans[index] = find_secrets(text)
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    return docs.withColumn(
        "secrets",
        chunked_udf(scan_chunk, _SPANS_SCHEMA, _SCAN_CHUNK_BYTES)(sanitize_text()),
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", length_column: str | None = None
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping spans share a single mask.

    If ``length_column`` exists, it is updated to the new length of each redacted text. Rows without
    secrets (including those with null text) and all other columns are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for index, text in _prefilter_texts(texts):
            if spans := find_secrets(text):
                redacted_texts[index] = _mask_spans(text, spans, mask)
        return pa.array(redacted_texts, pa.string())

    redacted = chunked_udf(redact_chunk, "string", _SCAN_CHUNK_BYTES)(sanitize_text())
    df = docs.select(struct("*").alias("row"), redacted.alias("redacted"))
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if length_column in docs.columns:
        length = coalesce(F.length("redacted"), col("row")[length_column])
        row = row.withField(length_column, length)
    return df.select(row.alias("row")).select("row.*")


def find_secrets(text: str) -> list[Span]:
    """Return the secret spans in ``text``, sorted by start offset."""
    assignments = (
        match
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    matches_by_kind = zip(
        PATTERN_KINDS,
        (
            assignments,
            _AWS_ACCESS_KEY_PATTERN.finditer(text),
            _HEX_PATTERN.finditer(text),
        ),
    )
    spans = [
        Span(kind, *match.span(), False)
        for kind, matches in matches_by_kind
        for match in matches
    ]
    return sorted(
        [*spans, *_find_confirmed_spans(text, _MAX_DECODE_DEPTH)],
        key=lambda span: span.start,
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    return zip(np.flatnonzero(is_candidate), texts.filter(is_candidate).to_pylist())


def _find_confirmed_spans(text: str, remaining_depth: int) -> list[Span]:
    """Return spans of parsed secrets, dropping nested ones such as a key body in its PEM block."""
    candidates = [
        (start, -end, kind)
        for kind, start, end in _iter_candidate_spans(text, remaining_depth)
        if kind
    ]
    spans = []
    for start, negated_end, kind in sorted(candidates):
        if not spans or -negated_end > spans[-1].end:
            spans.append(Span(kind, start, -negated_end, True))
    return spans


def _iter_candidate_spans(
    text: str, remaining_depth: int
) -> Iterator[tuple[str | None, int, int]]:
    """Yield ``(kind, start, end)`` per encoded candidate; kind is None if no secret is detected."""
    for match in _PEM_PATTERN.finditer(text):
        yield _detect_pem_key_kind(re.sub(r"\\+[nr]", "\n", match[2])), *match.span()
    for match in _JWT_PATTERN.finditer(text):
        if is_signed_token(_decode_base64(match[1]), _decode_base64(match[2])):
            yield "signed_token", *match.span()
    for match in _HEX_BYTES_PATTERN.finditer(text):
        yield _detect_secret_kind(
            bytes.fromhex(match[0].replace(":", "")), remaining_depth
        ), *match.span()
    for match in _BASE64_PATTERN.finditer(text):
        # Long lines may be separate values or one wrapped value, possibly ending in a short line.
        line_spans = {
            line.span() for line in _LONG_LINE_PATTERN.finditer(text, *match.span())
        }
        kind_by_span = {
            (start, end): _detect_secret_kind(
                _decode_base64(text[start:end]), remaining_depth
            )
            for start, end in {match.span(1), *line_spans}
        }
        if match[2] and not kind_by_span[match.span(1)]:
            kind_by_span[match.span()] = _detect_secret_kind(
                _decode_base64(match[0]), remaining_depth
            )
        yield from ((kind, *span) for span, kind in kind_by_span.items())


def _detect_pem_key_kind(body: str) -> str | None:
    if headers := _CIPHER_HEADERS_PATTERN.search(body):
        num_blocks, remainder = divmod(
            len(_decode_base64(body[headers.end() :])), len(headers[1]) // 2
        )
        return "encrypted_key" if num_blocks > 1 and remainder == 0 else None
    return detect_private_key_kind(_decode_base64(body))


def _detect_secret_kind(data: bytes, remaining_depth: int) -> str | None:
    """Return the private key kind of ``data`` or, for ASCII text, the kind of its first secret."""
    kind = detect_private_key_kind(data)
    if kind is None and remaining_depth and data.isascii():
        return next(
            (
                span.kind
                for span in _find_confirmed_spans(data.decode(), remaining_depth - 1)
            ),
            None,
        )
    return kind


def _decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, ignoring padding and newlines; empty if truncated."""
    normalized = re.sub("[^A-Za-z0-9+/]+", "", text.translate(_URL_SAFE_TO_STANDARD))
    return b"" if len(normalized) % 4 == 1 else binascii.a2b_base64(normalized + "==")


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
