"""Validate candidate private keys and signed tokens by parsing their encodings to rule out false positives.

Each detector returns the format name, or None. Public keys and certificates are not treated as secrets.
"""

from __future__ import annotations

import base64
import json
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_NESTING_DEPTH = 12
# OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5
# Valid signature lengths in bytes for each algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256K?": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    "[RP]S(256|384|512)": range(128, 1025, 32),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Detect the format of a private key. Its nested length fields must cover ``data`` exactly."""
    parse = (
        _detect_openssh_key_format
        if data.startswith(_OPENSSH_MAGIC)
        else _detect_pgp_key_format if data[:1] >= b"\x80" else _detect_der_key_format
    )
    try:
        return parse(data)
    except (ValueError, IndexError):
        return None


def detect_signed_token_format(token: str) -> str | None:
    """Detect a JSON Web Signature by checking the signature length against the algorithm in its header."""
    header, payload, signature = token.split(".")
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return None
    sizes = next(
        (
            sizes
            for pattern, sizes in _SIGNATURE_BYTES.items()
            if re.fullmatch(pattern, str(algorithm))
        ),
        (),
    )
    is_valid = len(decode_base64(signature)) in sizes and (
        not payload or decode_base64(payload)
    )
    return f"jws-{algorithm}" if is_valid else None


def _detect_der_key_format(data: bytes) -> str | None:
    [(outer_tag, body)] = _parse_der_fields(data)
    if outer_tag != _SEQUENCE:
        return None
    tags, values = zip(*_parse_der_fields(body))
    version = values[0] if tags[0] == _INTEGER else None
    if tags[:9] == (_INTEGER,) * 9 and version in (b"\0", b"\1"):
        return "pkcs1-rsa"
    if tags == (_INTEGER,) * 6 and version == b"\0":
        return "dsa"
    if tags[:2] == (_INTEGER, _OCTETS) and version == b"\1" and len(values[1]) >= 20:
        return "sec1-ec"
    if (
        tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS)
        and version in (b"\0", b"\1")
        and _parse_algorithm_oid(values[1])
    ):
        return "pkcs8"
    if tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "pkcs8-encrypted"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, value = _parse_der_fields(identifier)[0]
    return value if tag == _OBJECT_ID else b""


def _parse_der_fields(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse ``data`` into (tag, value) pairs. Raise ValueError if a length at any depth is out of bounds."""
    if depth > _MAX_NESTING_DEPTH:
        raise ValueError("No key is nested this deeply.")
    fields, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length & 0x80:
            length_bytes, offset = _read_bytes(data, offset, length & 0x7F)
            length = int.from_bytes(length_bytes)
        value, offset = _read_bytes(data, offset, length)
        if tag & _DER_CONSTRUCTED_BIT:
            _parse_der_fields(value, depth + 1)
        fields.append((tag, value))
    return fields


def _detect_openssh_key_format(data: bytes) -> str | None:
    """Detect an OpenSSH key. The layout is magic, cipher, KDF, KDF options, key count, public keys, private section."""
    cipher, offset = _read_length_prefixed(data, len(_OPENSSH_MAGIC))
    for _ in range(2):
        _, offset = _read_length_prefixed(data, offset)
    key_count_bytes, offset = _read_bytes(data, offset, 4)
    for _ in range(int.from_bytes(key_count_bytes)):
        _, offset = _read_length_prefixed(data, offset)
    private_section, offset = _read_length_prefixed(data, offset)
    if not private_section or len(private_section) % 8:
        return None
    if cipher == b"none":
        return (
            "openssh"
            if offset == len(data) and private_section[:4] == private_section[4:8]
            else None
        )
    # Authenticated ciphers append an authentication tag.
    return "openssh-encrypted" if len(data) - offset in (0, 16) else None


def _detect_pgp_key_format(data: bytes) -> str | None:
    """Detect an OpenPGP packet sequence (RFC 9580) that starts with a secret-key packet of a known version."""
    packets, offset = [], 0
    while offset < len(data):
        header = data[offset]
        first_length_byte = data[offset + 1]
        if header < 0x80:
            return None
        if header < 0xC0:
            length_bytes, offset = _read_bytes(data, offset + 1, 1 << (header & 3))
            length = int.from_bytes(length_bytes)
        elif first_length_byte < 192:
            length, offset = first_length_byte, offset + 2
        elif first_length_byte < 224:
            length = (first_length_byte - 192) * 256 + data[offset + 2] + 192
            offset = offset + 3
        else:
            length = int.from_bytes(data[offset + 2 : offset + 6])
            offset = offset + 6
        body, offset = _read_bytes(data, offset, length)
        packets.append((header >> 2 & 15 if header < 0xC0 else header & 63, body))
    tag, body = packets[0]
    return (
        "openpgp"
        if tag == _PGP_SECRET_KEY_TAG and body[0] in (4, 5, 6) and 1 <= body[5] <= 28
        else None
    )


def _read_length_prefixed(data: bytes, offset: int) -> tuple[bytes, int]:
    length_bytes, offset = _read_bytes(data, offset, 4)
    return _read_bytes(data, offset, int.from_bytes(length_bytes))


def _read_bytes(data: bytes, offset: int, length: int) -> tuple[bytes, int]:
    if offset + length > len(data):
        raise ValueError("A length runs past the end.")
    return data[offset : offset + length], offset + length
