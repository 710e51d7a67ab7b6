"""Audit log of the raw bars that cleaning removes or leaves without a usable return."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import ASSET_DATE_WINDOW
from panelwright.functions.numeric import finite_or_null
from panelwright.operators.screens import ScreenFlag

# Rule name -> (SQL condition, outcome), in evaluation order.
REMOVAL_RULES = {
    "unknown_instrument": ("exchange_code IS NULL", "removed"),
    "missing_price": ("close IS NULL OR adjusted_close IS NULL", "removed"),
    "non_positive_price": ("least(close, adjusted_close) <= 0", "removed"),
}
SCREENING_RULES = {
    "sentinel": (f"screen_flags & {ScreenFlag.SENTINEL.value} > 0", "screened"),
    "reversal": (f"screen_flags & {ScreenFlag.REVERSAL.value} > 0", "screened"),
    "first_bar": ("is_first", "no_return"),
}


def cleaning_ledger(
    prices: DataFrame, assets: DataFrame, screened_bars: DataFrame
) -> DataFrame:
    """Return one row per affected raw bar with its first matching rule. ``screened_bars`` are the cleaned, flagged bars."""
    close_exprs = (
        f"{finite_or_null(name)} AS {name}" for name in ("close", "adjusted_close")
    )
    exchanges = assets.select("asset_id", "exchange_code")
    raw_bars = prices.selectExpr(*tables.BAR_KEY, *close_exprs).join(
        exchanges, "asset_id", "left"
    )
    cleaned_bars = screened_bars.selectExpr(
        "*", f"lag(date) OVER ({ASSET_DATE_WINDOW}) IS NULL AS is_first"
    )
    return _build_ledger_entries(raw_bars, REMOVAL_RULES).unionByName(
        _build_ledger_entries(cleaned_bars, SCREENING_RULES)
    )


def _build_ledger_entries(
    bars: DataFrame, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    rule_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, (condition, _) in rules.items()
    )
    outcome_clauses = " ".join(
        f"WHEN '{rule}' THEN '{outcome}'" for rule, (_, outcome) in rules.items()
    )
    labeled_bars = bars.selectExpr(
        "*",
        f"CASE {rule_clauses} END AS rule",
        f"CASE rule {outcome_clauses} END AS outcome",
    )
    return labeled_bars.filter("rule IS NOT NULL").selectExpr(
        *tables.CLEANING_LEDGER.columns
    )
