"""SQL expression builders that parse JSON one level at a time, keeping every value as a string.

A value with an unexpected structure does not affect its siblings, body size is bounded only by Spark's string limit,
and results do not depend on session settings. Objects preserve their key order, and looking up a duplicate key
returns the first value.
"""

from __future__ import annotations

_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}', 'maxNestingDepth', '{2**31 - 1}')"""
# Once unquoted, a string that starts with a bracket looks like an array or object, so such strings are prefixed with
# this Unicode noncharacter. In valid JSON, an unescaped quote directly before `[` or `{` is always an opening quote.
_STRING_MARKER = r"'﷐'"
_MARKED_BODY = rf"""regexp_replace(body, r'"(?=[{{\[]|\\u00[57][bB])(?<!\\")', concat('"', {_STRING_MARKER}))"""


def _parse_body(opening_char: str, schema: str, body_expr: str = _MARKED_BODY) -> str:
    """Parse ``body_expr`` as ``schema``, yielding null unless it is one valid JSON value starting with ``opening_char``.

    The parser ignores trailing content. To detect it, the body is wrapped in a two-element array whose second
    element is a sentinel derived from the body's hash. The result is valid only if the sentinel is parsed intact.
    """
    sentinel = "string(xxhash64(body))"
    parsed_pair = f"""from_json(concat('[', {body_expr}, ',[{{"seal":', {sentinel}, '}}]]'), 'array<{schema}>', {_STRICT_JSON_OPTIONS})"""
    is_valid = f"size(two) = 2 AND contains(string(two[1]), {sentinel})"
    validated_expr = (
        f"transform(array({parsed_pair}), two -> IF({is_valid}, two[0], NULL))[0]"
    )
    return rf"IF(startswith(ltrim(' \t\r\n', body), '{opening_char}'), {validated_expr}, NULL)"


def parse_json_object(json_expr: str) -> str:
    """Parse a JSON object into a map of strings. Any other value yields null."""
    return f"IF(startswith({json_expr}, '{{'), from_json({json_expr}, 'map<string, string>', {_STRICT_JSON_OPTIONS}), NULL)"


def parse_json_objects(array_expr: str) -> str:
    """Apply :func:`parse_json_object` to each element of an array."""
    return f"transform({array_expr}, element -> {parse_json_object('element')})"


def parse_json_array(json_expr: str) -> str:
    """Parse a JSON array into an array of strings. Any other value yields null."""
    return f"IF(startswith({json_expr}, '['), from_json({json_expr}, 'array<string>', {_STRICT_JSON_OPTIONS}), NULL)"


def scalar(value_expr: str) -> str:
    """Remove the string marker from a key or leaf value to restore its original text."""
    return f"replace({value_expr}, {_STRING_MARKER}, '')"


# The ``body`` column parsed as an array; null unless it is a valid JSON array.
BODY_ELEMENTS = _parse_body("[", "array<string>")
# The same array with each element parsed as a map. Nearly all bodies contain only objects and are parsed in one pass.
# The rest fall back to splitting the array and parsing each element separately.
BODY_OBJECTS = f"coalesce({_parse_body('[', 'array<map<string, string>>', 'body')}, {parse_json_objects(BODY_ELEMENTS)})"
# The ``body`` column parsed as a map; null if it is not a valid JSON object or is a vendor error response.
BODY_DOCUMENT = f"""get(filter(transform(array({_parse_body("{", "string")}), whole -> {parse_json_object("whole")}),
    sections -> NOT map_contains_key(sections, 'error')), 0)"""
