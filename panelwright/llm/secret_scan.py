"""Credential detection using three regex patterns, plus structural validation of keys and tokens.

A base64 or hex candidate is reported as a ``private_key`` or ``signed_token`` only after it has been decoded and
parsed. This avoids false positives on placeholders, public keys and truncated examples, while still detecting
keys that lack ASCII armour or are wrapped in a second encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.llm.batches import apply_text_udf
from panelwright.llm.key_formats import (
    decode_base64,
    detect_private_key_format,
    detect_signed_token_format,
)

# Maps each kind to its regex, the capture group containing the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "private_key", "signed_token")

Span = tuple[str, int, int, str | None]

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, format: string>>"
_ARMOURED_BLOCK_PATTERN = re.compile(
    r"-----BEGIN [A-Z0-9 ]+-----((?:[^-]++|-(?!----))*+)-----END [A-Z0-9 ]+-----"
)
# Matches header lines and the OpenPGP checksum line.
_ARMOUR_METADATA_PATTERN = re.compile(
    r"(?m)^[^\w\n]*+(?:[\w-]++: .*|(?<==)[A-Za-z0-9+/]{4}\s*?$)"
)
_CIPHER_HEADER_PATTERN = re.compile(r"DEK-Info: [A-Z0-9-]+,([0-9A-Fa-f]{16,32})\b")
_ENCODED_STRING_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{50,}={0,2}")
_JWT_PATTERN = re.compile(r"(?a)eyJ(?<![\w-]eyJ)[\w-]++\.[\w-]*+\.[\w-]++")
_MAX_DECODE_DEPTH = 2


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the :func:`find_secrets` ``spans`` and a count per kind for every row, including duplicates.

    A null or empty text has no spans. No shuffle is needed, and secret values are never copied into the result.
    """
    spans_df = documents.select(
        "doc_id", apply_text_udf(find_secrets, _SPANS_SCHEMA).alias("spans")
    )
    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in SECRET_KINDS
    )
    return spans_df.selectExpr("*", *count_exprs)


def redact_secrets(documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, keeping all rows and columns. Assignments keep their key name."""

    def redact_text(text: str) -> str | None:
        unmasked_segments, masked_end = [], 0
        for _, start, end, _ in find_secrets(text, values_only=True):
            if start >= masked_end:
                unmasked_segments.append(text[masked_end:start])
            masked_end = max(masked_end, end)
        return (
            mask.join([*unmasked_segments, text[masked_end:]])
            if unmasked_segments
            else None
        )

    return documents.withColumn(
        "text", F.coalesce(apply_text_udf(redact_text, "string"), F.col("text"))
    )


def find_secrets(text: str, values_only: bool = False) -> list[Span]:
    """Return each secret's kind, start, exclusive end and validated format, sorted by start and kind.

    Offsets are in code points. Matches of one pattern do not overlap, but spans of different kinds may. An
    assignment's span runs from its key name to the end of its value, or covers just the value with ``values_only``.
    """
    spans: list[Span] = [
        (kind, *match.span(group if values_only else 0), None)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    spans += _find_validated_secrets(text, _MAX_DECODE_DEPTH)
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def _find_validated_secrets(text: str, remaining_depth: int) -> Iterator[Span]:
    search_start = 0
    for match in _ARMOURED_BLOCK_PATTERN.finditer(text):
        if key_format := _detect_armoured_key_format(match[1]):
            yield from _find_encoded_secrets(
                text, search_start, match.start(), remaining_depth
            )
            yield "private_key", *match.span(), key_format
            search_start = match.end()
    yield from _find_encoded_secrets(text, search_start, len(text), remaining_depth)
    for match in _JWT_PATTERN.finditer(text):
        if token_format := detect_signed_token_format(match[0]):
            yield "signed_token", *match.span(), token_format


def _find_encoded_secrets(
    text: str, start: int, end: int, remaining_depth: int
) -> Iterator[Span]:
    """Yield contiguous hex or base64 spans that decode to a private key or to text containing a validated secret."""
    for match in _ENCODED_STRING_PATTERN.finditer(text, start, end):
        try:
            data = bytes.fromhex(match[0].removeprefix("0x"))
        except ValueError:
            data = decode_base64(match[0])
        if key_format := detect_private_key_format(data):
            yield "private_key", *match.span(), key_format
        elif remaining_depth and (
            nested_span := next(
                _find_validated_secrets(data.decode("latin-1"), remaining_depth - 1),
                None,
            )
        ):
            yield nested_span[0], *match.span(), f"wrapped-{nested_span[3]}"


def _detect_armoured_key_format(body: str) -> str | None:
    """Detect the key format of the body between BEGIN and END, which may be indented, quoted or string-escaped."""
    unescaped_body = body.replace("\\r", "").replace("\\n", "\n")
    data = decode_base64(
        re.sub(r"""[\s"'\\>#*]""", "", _ARMOUR_METADATA_PATTERN.sub("", unescaped_body))
    )
    if cipher_match := _CIPHER_HEADER_PATTERN.search(unescaped_body):
        # Only the length of an encrypted key can be validated: it must be a multiple of the block size (the IV length).
        return (
            "pem-encrypted"
            if len(data) >= 48 and len(data) % (len(cipher_match[1]) // 2) == 0
            else None
        )
    return detect_private_key_format(data)
