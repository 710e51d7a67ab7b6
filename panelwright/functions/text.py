"""SQL expression builders for strings."""

from __future__ import annotations

from collections.abc import Collection, Iterable

_WORD_PATTERN = r"r'[\p{L}\p{Nd}]+'"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping ``${`` to prevent Spark's variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def isin_expr(expr: str, values: Collection[str | None]) -> str:
    """Build a predicate for ``expr`` being in ``values``, which may be empty or include None to match null."""
    in_list = literals(sorted(value for value in values if value is not None))
    return f"({f'{expr} IN ({in_list})' if in_list else 'false'}{f' OR {expr} IS NULL' if None in values else ''})"


def words(text: str) -> str:
    """Tokenise ``text`` into upper-cased sequences of Unicode letters and digits. Null gives an empty array."""
    return f"regexp_extract_all(upper(coalesce({text}, '')), {_WORD_PATTERN}, 0)"


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing spaces, tabs and carriage returns from ``text``."""
    return rf"btrim({text}, ' \t\r')"
