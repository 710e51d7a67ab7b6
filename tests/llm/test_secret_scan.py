"""Secret scanning tests. All keys, tokens and passwords are built from dummy values and grant no access."""

import base64
import json
import re
import textwrap
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings, strategies

from panelwright.llm import queries
from panelwright.llm.key_formats import detect_private_key_format
from panelwright.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    read_table_rows,
)

FILLER = bytes(range(100, 164))


def encode_der(tag, *parts):
    value = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(value)])
            if len(value) < 128
            else b"\x82" + len(value).to_bytes(2)
        )
        + value
    )


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_pem(data, label="PRIVATE KEY", headers="", checksum=""):
    body = textwrap.fill(base64.b64encode(data).decode(), 64)
    return f"-----BEGIN {label}-----\n{headers}{body}{checksum}\n-----END {label}-----"


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        (FILLER * 9)[:signature_bytes],
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text):
    return [
        (text[start:end], key_format)
        for _, start, end, key_format in find_secrets(text)
        if key_format
    ]


ALGORITHM = encode_der(0x30, encode_der(0x06, bytes.fromhex("2b6570")))
PUBLIC_KEY = encode_der(0x30, ALGORITHM, encode_der(0x03, FILLER))
KEYS = {
    "pkcs1-rsa": encode_der(
        0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, FILLER)] * 8
    ),
    "dsa": encode_der(0x30, encode_der(0x02, b"\0"), *[encode_der(0x02, FILLER)] * 5),
    "sec1-ec": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, FILLER[:32]),
        encode_der(0xA0, encode_der(0x06, b"\x2b\x81\x04\x00\x0a")),
    ),
    "pkcs8": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        ALGORITHM,
        encode_der(0x04, encode_der(0x04, FILLER[:32])),
    ),
    "pkcs8-encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(0x04, FILLER),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(FILLER, b"1234" * 16),
    "openpgp": b"\x94\x46\x04\0\0\0\0\x16" + FILLER + b"\xcd\x04name",
}


@pytest.mark.parametrize("key_format", KEYS)
def test_confirms_private_key_in_every_encoding(key_format):
    key_bytes = KEYS[key_format]
    pem = encode_pem(key_bytes)
    for text in (
        pem,
        pem.replace("\n", "\\n"),
        pem.replace("\n", "\r\n  "),
        base64.b64encode(key_bytes).decode(),
    ):
        assert find_confirmed_secrets(f"é🙂 {text} end") == [(text, key_format)]
    assert find_confirmed_secrets(key_bytes.hex().upper()) == [
        (key_bytes.hex().upper(), key_format)
    ]
    base64_pem = base64.b64encode(pem.encode()).decode()
    assert find_confirmed_secrets(f"tls.key: {base64_pem}") == [
        (base64_pem, f"wrapped-{key_format}")
    ]


@pytest.mark.parametrize("key_format", KEYS)
def test_rejects_key_with_length_mismatch(key_format):
    assert find_confirmed_secrets(encode_pem(KEYS[key_format][:-1])) == []
    assert detect_private_key_format(KEYS[key_format] + b"\1") is None


def test_parses_armor_headers_and_checksums():
    pgp_block = encode_pem(
        KEYS["openpgp"], "PGP PRIVATE KEY BLOCK", "Version: made-up\n\n", "\n=AbCd"
    )
    encrypted_pem = encode_pem(
        FILLER,
        "RSA PRIVATE KEY",
        f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n",
    )
    assert find_confirmed_secrets(f"{pgp_block}\n{encrypted_pem}") == [
        (pgp_block, "openpgp"),
        (encrypted_pem, "pem-encrypted"),
    ]


def test_public_keys_and_malformed_secrets_are_not_confirmed():
    malformed_key = encode_der(
        0x30, encode_der(0x02, b"\0"), b"\x30\x05\x06\x09abc", encode_der(0x04, FILLER)
    )
    texts = [
        encode_pem(PUBLIC_KEY, "PUBLIC KEY"),
        encode_pem(PUBLIC_KEY),
        encode_pem(malformed_key),
        "-----BEGIN PRIVATE KEY-----\nput your key here\n-----END PRIVATE KEY-----",
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"alg": "none"}, 32),
        make_jwt({"typ": "JWT"}, 32),
        make_jwt({"alg": ["HS256"]}, 32),
    ]
    assert find_confirmed_secrets("\n".join(texts)) == []


@pytest.mark.parametrize(
    "algorithm, signature_bytes",
    [("HS256", 32), ("RS256", 256), ("ES512", 132), ("EdDSA", 64)],
)
def test_confirms_signed_jwt_from_header(algorithm, signature_bytes):
    token = make_jwt({"alg": algorithm}, signature_bytes)
    assert find_confirmed_secrets(f"Bearer {token}.") == [(token, f"jws-{algorithm}")]


@settings(max_examples=300, deadline=None, database=None)
@given(
    data=strategies.sampled_from(list(KEYS.values())),
    at=strategies.integers(0, 40),
    junk=strategies.binary(),
)
def test_corrupted_keys_do_not_raise(data, at, junk):
    assert detect_private_key_format(data[:at] + junk + data[at + len(junk) :]) in {
        None,
        "openssh-encrypted",
        *KEYS,
    }


def test_regex_patterns_use_code_point_offsets_and_skip_short_matches():
    text = f"🙂 API_KEY': '{'ab' * 8}' token=secret='x' AKIA{'Z' * 14} AKIA{'Z' * 13} toKen={'y' * 12}"
    other_matches = [("hex", 13, 29, None), ("access", 48, 66, None)]
    assert find_secrets(text) == [("assign", 2, 29, None), *other_matches]
    assert find_secrets(text, values_only=True) == [
        ("assign", 13, 29, None),
        *other_matches,
    ]
    assert find_secrets(f"token=secret: {'y' * 12}") == []


def test_scans_adversarial_input_in_linear_time():
    for text in (
        "eyJ" * 100_000,
        "-----BEGIN A-----" * 20_000,
        "token" + " " * 300_000,
        "-" * 300_000,
    ):
        assert find_confirmed_secrets(text) == []


def test_query_matches_reference_regexes(spark, data_dir):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    expected = Counter()
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        spans = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in patterns
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(sum(spans, []), key=lambda s: s[1])
        )
        expected[
            doc_id,
            *map(len, spans),
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    result_df = queries.document_secrets(spark, data_dir)
    assert (
        collect_row_counts(
            result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
        == expected
    )


def test_scans_edge_case_rows_and_redacts_only_secrets(make_table, no_documents):
    text_with_secrets = f"{LONG_TEXT} password={'ab' * 9} {encode_pem(KEYS['pkcs8'])}."
    documents = make_table([*EDGE_CASE_ROWS, (20, text_with_secrets)])
    counts = collect_row_counts(
        scan_secrets(documents), "doc_id", "n_assign", "n_private_key"
    )
    assert counts == Counter(
        [*((doc_id, 0, 0) for doc_id, _ in EDGE_CASE_ROWS), (20, 1, 1)]
    )
    redacted_df = redact_secrets(documents)
    assert redacted_df.dtypes == documents.dtypes
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, (20, f"{LONG_TEXT} password=[SECRET] [SECRET].")]
    )
    assert scan_secrets(no_documents).count() == 0
