"""Validate private keys and signed tokens by parsing their binary structure.

All encoded lengths must match exactly. Random data, hashes, public keys and certificates are
rejected.
"""

import json

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_DER_DEPTH = 12

# Object identifiers of key algorithms (RFC 8017, 3279, 5480 and 8410).
_KEY_KINDS_BY_OID = {
    "2a864886f70d010101": "rsa_key",
    "2a8648ce380401": "dsa_key",
    "2a8648ce3d0201": "ec_key",
    "2b656e": "x25519_key",
    "2b656f": "x448_key",
    "2b6570": "ed25519_key",
    "2b6571": "ed448_key",
}
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_ENCRYPTION_OID_PREFIXES = ("2a864886f70d0105", "2a864886f70d010c01")
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes by algorithm (RFC 7518, 8037 and 8812).
_RSA_SIZES = range(128, 2049)
_SIGNATURE_SIZES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}{bits}": _RSA_SIZES
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}

DerElement = tuple[int, "bytes | list[Element]"]


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the type of a DER or OpenSSH private key, or None if ``data`` is not one."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_kind(data.removeprefix(_OPENSSH_MAGIC))
        return _detect_der_key_kind(data)
    except ValueError:
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Check that the signature length matches the algorithm in the JSON Web Signature header."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(signature) in _SIGNATURE_SIZES.get(
        algorithm, ()
    )


def _detect_der_key_kind(data: bytes) -> str | None:
    if data[:1] != bytes([_SEQUENCE]):
        return None
    ((_, fields),) = _parse_der_elements(data, _MAX_DER_DEPTH)
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    has_version = values[:1] in ([b"\0"], [b"\1"])
    if has_version and tags[:9] == [_INTEGER] * 9:
        modulus, _, _, p, q = map(int.from_bytes, values[1:6])
        return "rsa_key" if min(p, q) > 1 and modulus % (p * q) == 0 else None
    if has_version and tags == [_INTEGER] * 6:
        p, q = map(int.from_bytes, values[1:3])
        return "dsa_key" if q > 1 and p % q == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS] and values[0] == b"\1":
        return "ec_key" if 20 <= len(values[1]) <= 72 else None
    if (
        has_version
        and tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]
        and _get_algorithm_oid(values[1])
    ):
        has_single_element = len(_parse_der_elements(values[2], _MAX_DER_DEPTH)) == 1
        return (
            _KEY_KINDS_BY_OID.get(_get_algorithm_oid(values[1]), "private_key")
            if has_single_element
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(values[0]).startswith(
        _ENCRYPTION_OID_PREFIXES
    ):
        return "encrypted_key"
    return None


def _get_algorithm_oid(identifier: list[DerElement]) -> str:
    return (
        identifier[0][1].hex() if identifier and identifier[0][0] == _OBJECT_ID else ""
    )


def _parse_der_elements(data: bytes, max_depth: int) -> list[DerElement]:
    """Parse all of ``data`` into (tag, value) pairs, recursing into constructed values."""
    elements, offset = [], 0
    while offset < len(data):
        tag, size = data[offset : offset + 2]
        offset += 2
        if size >= 0x80:
            size, offset = (
                int.from_bytes(data[offset : offset + size - 0x80]),
                offset + size - 0x80,
            )
            if size < 0x80:
                raise ValueError("a length is not in its shortest form")
        if offset + size > len(data) or max_depth == 0:
            raise ValueError("a value does not fit into its parent")
        body = data[offset : offset + size]
        offset = offset + size
        elements.append(
            (
                tag,
                (
                    _parse_der_elements(body, max_depth - 1)
                    if tag & _CONSTRUCTED
                    else body
                ),
            )
        )
    return elements


def _detect_openssh_key_kind(data: bytes) -> str | None:
    (cipher, _kdf_name, _kdf_options), rest = _read_ssh_strings(data, 3)
    (public_blob, *_, private_blob), auth_tag = _read_ssh_strings(
        rest[4:], int.from_bytes(rest[:4]) + 1
    )
    (key_type,), _ = _read_ssh_strings(public_blob, 1)
    if cipher != b"none":
        return (
            "encrypted_key"
            if len(private_blob) % 8 == 0 and len(auth_tag) in (0, 16)
            else None
        )
    is_consistent = private_blob[:4] == private_blob[4:8] and _read_ssh_strings(
        private_blob[8:], 1
    )[0] == [key_type]
    return "openssh_key" if is_consistent and not auth_tag else None


def _read_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Read ``count`` strings with 32-bit length prefixes (RFC 4251); return them and the rest."""
    strings, offset = [], 0
    for _ in range(count):
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if end > len(data):
            raise ValueError("a string runs past the end")
        strings.append(data[offset + 4 : end])
        offset = end
    return strings, data[offset:]
