"""Bitmasks that encode the days of a month as bits 1 to 31 of an integer.

When only the presence of daily rows matters, pre-aggregating them to masks cuts the number of shuffled
rows about twentyfold and avoids sorting by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate

# Six weeks with the weekday bits set and the weekend bits clear, starting with Monday at bit 0.
_WEEKDAY_BIT_PATTERN = sum(0b11111 << 7 * week for week in range(6))


def build_day_masks(df: DataFrame, key: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Aggregate to one row per key and ``month`` of ``date``, with the ``days`` bitmask and any extra aggregates."""
    mask_expr = "bit_or(shiftleft(1L, dayofmonth(date))) AS days"
    return aggregate(df, [*key, "trunc(date, 'month') AS month"], mask_expr, *agg_exprs)


def weekday_mask(month: str) -> str:
    """Return the month's Monday-to-Friday bitmask. Bits past the end of the month may also be set."""
    return f"shiftleft(shiftright({_WEEKDAY_BIT_PATTERN}L, weekday({month})), 1)"


def mask_before_day(mask: str, day: str) -> str:
    return f"({mask} & (shiftleft(1L, {day}) - 1))"


def mask_to_days(mask: str) -> str:
    """Return the days in the mask as an ascending array."""
    return f"filter(sequence(1, 31), day -> bit_get({mask}, day) = 1)"


def first_day_in_mask(mask: str) -> str:
    """Return the position of the lowest set bit."""
    return f"bit_count(({mask} & -{mask}) - 1)"


def last_day_in_mask(mask: str) -> str:
    """Return the position of the highest set bit. Adding 0.5 avoids rounding down at exact powers of two."""
    return f"int(log2({mask} + 0.5D))"
