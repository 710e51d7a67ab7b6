"""Static and dynamic screens from Ince and Porter (2006). Rows are flagged, never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntFlag

from pyspark.sql import DataFrame

from panelwright.conventions import ASSET_DATE_WINDOW
from panelwright.functions.frames import aggregate
from panelwright.functions.numeric import compound_returns
from panelwright.functions.text import literals, words
from panelwright.operators.universe import with_exchange
from panelwright.settings import ScreenSettings

# Name tokens that indicate a security is not a common share.
NON_COMMON_TOKENS = (
    "PREF",
    "PREFERRED",
    "WARRANT",
    "RIGHT",
    "UNIT",
    "ETF",
    "FUND",
    "BOND",
    "DUPLICATE",
    "ADR",
)


class ScreenFlag(IntFlag):
    """Bit flags stored in the ``screen_flags`` column."""

    LOW_PRICE = 1
    REVERSAL = 2
    EXTREME = 4
    STALE = 8
    SENTINEL = 16


SCREEN_COUNTS = {
    screen.name.lower(): f"count_if(screen_flags & {screen.value} > 0)"
    for screen in ScreenFlag
}


def apply_static_screens(
    assets: DataFrame, exchanges: DataFrame, tokens: Sequence[str] = NON_COMMON_TOKENS
) -> DataFrame:
    """Flag common equity using the vendor type and whole-word name tokens, including exchange-specific tokens.

    REITs are flagged but not excluded, since studies treat them differently.
    """
    local_tokens_expr = "transform(name_tokens, token -> upper(token)) AS local_tokens"
    tokenised = with_exchange(assets, exchanges, local_tokens_expr).selectExpr(
        "*", f"{words('name')} AS name_words"
    )
    exclusion_tokens_expr = (
        f"concat(array({literals(tokens)}), coalesce(local_tokens, array()))"
    )
    return tokenised.selectExpr(
        "asset_id",
        "vendor_type <=> 'Common Stock' AS type_ok",
        f"array_join(sort_array(array_intersect(name_words, {exclusion_tokens_expr})), ',') AS matched_tokens",
        "array_contains(name_words, 'REIT') AS is_reit",
        "type_ok AND matched_tokens = '' AS is_common_equity",
    )


def with_screen_flags(
    cleaned_bars: DataFrame,
    exchanges: DataFrame,
    settings: ScreenSettings = ScreenSettings(),
) -> DataFrame:
    """Add ``screen_flags`` to cleaned bars, and a ``screened_return`` that is null for bars flagged as reversals."""
    lookback = settings.stale_run - 1
    is_close_unchanged = " AND ".join(
        f"close = lag(close, {i + 1}) OVER ({ASSET_DATE_WINDOW})"
        for i in range(lookback)
    )
    bars = with_exchange(cleaned_bars, exchanges, "price_floor").selectExpr(
        "*",
        f"lag(close, 1) OVER ({ASSET_DATE_WINDOW}) < price_floor AS was_cheap",
        f"lag(daily_return) OVER ({ASSET_DATE_WINDOW}) AS return_before",
        f"lead(daily_return) OVER ({ASSET_DATE_WINDOW}) AS return_after",
        f"{is_close_unchanged} AS ends_stale_run",
    )

    def reversal_expr(first: str, second: str) -> str:
        has_jump = f"greatest({first}, {second}) >= {settings.reversal_jump}D"
        return f"({has_jump} AND {compound_returns(first, second)} < {settings.reversal_net}D)"

    conditions = {
        ScreenFlag.LOW_PRICE: "was_cheap",
        ScreenFlag.REVERSAL: f"{reversal_expr('return_before', 'daily_return')} OR {reversal_expr('daily_return', 'return_after')}",
        ScreenFlag.EXTREME: f"abs(daily_return) > {settings.extreme_return}D",
        ScreenFlag.STALE: f"max(ends_stale_run) OVER ({ASSET_DATE_WINDOW} ROWS BETWEEN CURRENT ROW AND {lookback} FOLLOWING)",
        ScreenFlag.SENTINEL: f"greatest(close, adjusted_close) >= {settings.sentinel_price}D",
    }
    bitmask_expr = " + ".join(
        f"IF({condition}, {screen.value}, 0)"
        for screen, condition in conditions.items()
    )
    return bars.selectExpr(
        *cleaned_bars.columns, f"{bitmask_expr} AS screen_flags"
    ).selectExpr(
        "*",
        f"IF(screen_flags & {ScreenFlag.REVERSAL.value} > 0, NULL, daily_return) AS screened_return",
    )


def count_screen_flags(screened_bars: DataFrame) -> DataFrame:
    """Count the bars flagged by each screen, per exchange."""
    return aggregate(
        screened_bars,
        ["exchange_code"],
        "count(*) AS n_bars",
        "count_if(screen_flags > 0) AS n_flagged",
        *(f"{count_expr} AS n_{name}" for name, count_expr in SCREEN_COUNTS.items()),
    )
