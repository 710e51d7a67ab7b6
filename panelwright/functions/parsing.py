"""Parse vendor strings into SQL types, returning null for malformed values instead of raising."""

from __future__ import annotations

from panelwright.functions.numeric import finite_or_null

# A plain cast would also accept "2024" as a date and "NaN", "1d" or "0x1p3" as numbers.
_DATE_PATTERN = r"r'^(?!0000)\d{4}-\d{2}-\d{2}\z'"
_NUMBER_PATTERN = r"r'^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z'"
_PLAIN_NUMBER_PATTERN = r"r'^[+-]?\d+(?:\.\d*)?\z'"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return f"try_cast(IF({text} RLIKE {_DATE_PATTERN}, {text}, NULL) AS date)"


def parse_number(text: str) -> str:
    """Parse a finite decimal number as a double."""
    return finite_or_null(
        f"try_cast(IF({text} RLIKE {_NUMBER_PATTERN}, {text}, NULL) AS double)"
    )


def parse_integer(text: str, dtype: str = "bigint") -> str:
    """Parse and truncate a number, or return null if it overflows ``dtype``. Plain digits stay exact beyond 2^53."""
    exact_cast = f"try_cast(substring_index({text}, '.', 1) AS {dtype})"
    return f"IF({text} RLIKE {_PLAIN_NUMBER_PATTERN}, {exact_cast}, try_cast({parse_number(text)} AS {dtype}))"


def parse_as_type(text: str, dtype: str) -> str:
    """Parse ``text`` as the SQL type ``dtype``."""
    if dtype == "string":
        return text
    if dtype == "date":
        return parse_date(text)
    return parse_number(text) if dtype == "double" else parse_integer(text, dtype)
