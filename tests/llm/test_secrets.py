"""Test secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import json
import re
import textwrap
import time
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from kerbflow.llm.key_formats import detect_private_key_kind
from kerbflow.llm.queries import secret_spans
from kerbflow.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    table,
)
from tests.support import rows

RANDOM_BYTES = Random(0).randbytes
FRAGMENTS = [
    *"\"' =:é.",
    "ToKen",
    "ſecret",
    "apikey=",
    "AKIA",
    "0a" * 4,
    "0a" * 12,
    "7" * 6,
]
ADVERSARIAL_FRAGMENTS = [
    "a",
    "ab:",
    "eyJ",
    "token ",
    "-----BEGIN A-----",
    "A" * 64 + "\n",
]


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length_bytes = (
        bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    )
    return bytes([tag]) + length_bytes + body


def integers(*values: int) -> bytes:
    return b"".join(
        encode_der(2, value.to_bytes(value.bit_length() // 8 + 1)) for value in values
    )


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(0x30, encode_der(6, bytes.fromhex(oid_hex)))


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encoded(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes, headers: str = "") -> str:
    body = headers + textwrap.fill(encoded(data), 64)
    return f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"


def make_jwt(header: object, signature_size: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        RANDOM_BYTES(signature_size),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 6, 7, 8))
SSH_PUBLIC = encode_ssh_strings(b"ssh-ed25519", RANDOM_BYTES(32))
SSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = [
    ("rsa_key", RSA),
    (
        "rsa_key",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_identifier("2a864886f70d010101"),
            encode_der(4, RSA),
        ),
    ),
    ("dsa_key", encode_der(0x30, integers(0, 6 * P + 1, P, 2, 3, 4))),
    (
        "ec_key",
        encode_der(
            0x30,
            integers(1),
            encode_der(4, RANDOM_BYTES(32)),
            encode_der(0xA1, encode_der(3, RANDOM_BYTES(66))),
        ),
    ),
    (
        "ed25519_key",
        encode_der(
            0x30,
            integers(0),
            encode_algorithm_identifier("2b6570"),
            encode_der(4, encode_der(4, RANDOM_BYTES(32))),
        ),
    ),
    (
        "encrypted_key",
        encode_der(
            0x30,
            encode_algorithm_identifier("2a864886f70d01050d"),
            encode_der(4, RANDOM_BYTES(64)),
        ),
    ),
    (
        "openssh_key",
        SSH_HEADER
        + encode_ssh_strings(
            SSH_PUBLIC, b"same" * 2 + SSH_PUBLIC + encode_ssh_strings(RANDOM_BYTES(64))
        ),
    ),
]
ENCODINGS = {
    "armour": armoured,
    "armour in a string": lambda key: armoured(key).replace("\n", "\\n"),
    "armour in base64": lambda key: encoded(armoured(key).encode()),
    "base64": encoded,
    "wrapped base64": lambda key: textwrap.fill(encoded(key), 76),
    "base64 for urls": lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
    "hex": bytes.hex,
    "hex with colons": lambda key: key.hex(":").upper(),
}


def confirmed(text: str) -> list[tuple]:
    return [(s.kind, text[s.start : s.end]) for s in find_secrets(text) if s.confirmed]


def find_spans_by_regex(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (k, *m.span())
        for k, p, n in rules
        for m in re.finditer(p, text)
        if len(m[1]) >= n
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_confirms_valid_keys_but_not_corrupted_keys(encoding):
    encode = ENCODINGS[encoding]
    for kind, key in KEYS:
        assert confirmed(f"é😀 key={encode(key)}\nThe end.") == [(kind, encode(key))]
        assert (
            confirmed(encode(key[:-1])) == confirmed(encode(key[:9] + key[10:])) == []
        )


def test_false_positives_are_not_confirmed():
    public_key = encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d010101"),
        encode_der(3, RANDOM_BYTES(200)),
    )
    wrong_factors = encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 6, 7, 8))
    nested = b""
    for _ in range(2_000):
        nested = encode_der(0x30, nested)
    for data in (
        public_key,
        wrong_factors,
        nested,
        SSH_PUBLIC,
        RANDOM_BYTES(300),
        b"plain words " * 9,
    ):
        assert all(confirmed(encode(data)) == [] for encode in ENCODINGS.values())


def test_encrypted_key_length_must_be_multiple_of_block_size():
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0F' * 16}\n\n"
    assert confirmed(key := armoured(RANDOM_BYTES(160), headers)) == [
        ("encrypted_key", key)
    ]
    assert confirmed(armoured(RANDOM_BYTES(161), headers)) == []


def test_jwt_algorithm_must_match_signature_length():
    for algorithm, signature_size in [("HS256", 32), ("ES512", 132), ("RS256", 256)]:
        token = make_jwt({"typ": "JWT", "alg": algorithm}, signature_size)
        assert confirmed(f"Bearer {token}.") == [("signed_token", token)]
    for header in (
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": ["HS256"]},
        {"type": "HS256"},
    ):
        assert confirmed(make_jwt(header, 32)) == []


@settings(max_examples=500)
@given(
    st.sampled_from(KEYS), st.integers(0, 60), st.binary(max_size=3), st.integers(0, 3)
)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, inserted, n_deleted):
    detect_private_key_kind(key[1][:offset] + inserted + key[1][offset + n_deleted :])


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in find_secrets(text) if not span.confirmed
    ] == find_spans_by_regex(text)


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets(unit * (500_000 // len(unit)))
    assert time.process_time() - start_time < 10


def test_scans_full_text_of_every_row():
    secrets = [encode(RSA) for encode in ENCODINGS.values()] + [
        make_jwt({"alg": "HS256"}, 32)
    ]
    input_rows = [
        *EDGE_CASE_ROWS,
        (7, f"{LONG_TEXT} AKIA{'X' * 12}"),
        *enumerate(secrets),
    ]
    scanned = rows(scan_secrets(make_documents(input_rows)))
    actual = (
        (row.doc_id, [tuple(span.values()) for span in row.secrets]) for row in scanned
    )
    assert to_multiset(actual) == to_multiset(
        (doc_id, find_secrets(text or "")) for doc_id, text in input_rows
    )
    assert sum(bool(row.secrets) for row in scanned) == len(secrets) + 1


def test_redaction_merges_overlapping_spans_and_preserves_other_data():
    raw_text = f'😀 token = "{"ab" * 20}" and {armoured(RSA)}.'
    expected_text = '😀 [REDACTED]" and [REDACTED].'
    docs_df = make_documents([*EDGE_CASE_ROWS, (9, raw_text)]).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    redacted_df = redact_secrets(docs_df, length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(redacted_df.drop("n_chars")) == to_multiset(
        make_documents([*EDGE_CASE_ROWS, (9, expected_text)])
    )
    assert rows(redacted_df.where("n_chars > -1").select("doc_id", "n_chars")) == [
        (9, len(expected_text))
    ]


def test_empty_table_returns_no_rows():
    assert (
        rows(scan_secrets(make_documents([])))
        == rows(redact_secrets(make_documents([])))
        == []
    )


def test_spans_match_reference_on_generated_documents(spark, sample_dir):
    expected = []
    for doc in table(sample_dir, "documents"):
        spans = find_spans_by_regex(doc.text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc.doc_id,
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
                0,
            )
        )
    assert to_multiset(secret_spans(spark, sample_dir)) == to_multiset(
        expected
    ) and any(r[5] for r in expected)
