"""Filter, pivot and align published factor returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelwright.conventions import MONTH_EXPR
from panelwright.functions.asof import AsOfLookup
from panelwright.functions.frames import aggregate
from panelwright.functions.joins import broadcast_if_small
from panelwright.functions.text import literal, literals
from panelwright.settings import PublicationLags

THREE_FACTORS = ("mkt_rf", "smb", "hml", "rf")

# FF3 and FF5 both publish these factors, often for the same date. Prefer FF3 to avoid double counting.
_PREFERRED_VALUE = "coalesce(max(IF(model = 'FF3' AND {0}, value, NULL)), max(IF(model = 'FF5' AND {0}, value, NULL)))"


def filter_fama_french(
    factors: DataFrame, frequency: str, names: Sequence[str]
) -> DataFrame:
    """Return the non-null FF3 and FF5 values of the named factors at the given frequency."""
    filtered = factors.filter(
        f"frequency = {literal(frequency)} AND model IN ('FF3', 'FF5') AND factor_name IN ({literals(names)})"
        " AND value IS NOT NULL"
    )
    return (
        filtered.filter("dayofmonth(date) = 1") if frequency == "monthly" else filtered
    )


def preferred_factor_exprs(names: Sequence[str]) -> list[str]:
    """Build one aggregate expression per factor that selects the FF3 value, falling back to FF5."""
    return [
        f"{_PREFERRED_VALUE.format(f'factor_name = {literal(name)}')} AS {name}"
        for name in names
    ]


def pivot_preferred_factors(
    factors: DataFrame, frequency: str, names: Sequence[str]
) -> DataFrame:
    """Pivot the preferred values to one row per region and date, with a column per factor."""
    return aggregate(
        filter_fama_french(factors, frequency, names),
        ["region", "date"],
        *preferred_factor_exprs(names),
    )


def get_monthly_factor_values(factors: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the preferred ``value`` per region, factor and month."""
    return aggregate(
        filter_fama_french(factors, "monthly", names),
        ["region", "factor_name", "date AS month"],
        f"{_PREFERRED_VALUE.format('true')} AS value",
    )


def compute_monthly_risk_free(factors: DataFrame) -> DataFrame:
    """Sum daily risk-free rates by region and month, without compounding."""
    return aggregate(
        pivot_preferred_factors(factors, "daily", ["rf"]),
        ["region", MONTH_EXPR],
        "sum(rf) AS risk_free",
    )


def pivot_model_factors(
    factors: DataFrame,
    model: str,
    region: str,
    frequency: str,
    start_date: date,
    names: Sequence[str] = THREE_FACTORS,
) -> DataFrame:
    """Pivot one model's values to a column per factor for use in regressions."""
    subset = factors.filter(
        f"model = {literal(model)} AND region = {literal(region)} AND frequency = {literal(frequency)}"
        f" AND date >= DATE '{start_date}'"
    )
    return aggregate(
        subset,
        ["date"],
        *(f"max(IF(factor_name = {literal(n)}, value, NULL)) AS `{n}`" for n in names),
    )


def align_factors(
    monthly: DataFrame,
    factors: DataFrame,
    names: Sequence[str] = THREE_FACTORS,
    lags: PublicationLags = PublicationLags(),
) -> DataFrame:
    """Explode rows by factor and join contemporaneous and point-in-time values on ``region`` and ``month``.

    ``same_month_value`` was realised during the month and explains its return. ``known_value``, from
    ``known_month``, is the latest published at month start, and the only one free of look-ahead bias for prediction.
    """
    factor_values = get_monthly_factor_values(factors, names)
    realised = broadcast_if_small(
        factor_values.withColumnRenamed("value", "same_month_value")
    )
    exploded = monthly.selectExpr(
        "*", f"explode(array({literals(names)})) AS factor_name"
    )
    exploded = exploded.join(realised, ["region", "factor_name", "month"], "left")
    series_key = "concat(factor_name, '/', region)"
    published_lookup = AsOfLookup(
        factor_values,
        series_key,
        f"add_months(month, {lags.factors:d})",
        "struct(month AS known_month, value AS known_value)",
        step="MONTH",
    )
    return published_lookup.attach(exploded, series_key, "month", "known").selectExpr(
        "* EXCEPT (known)", "known.*"
    )
