"""Additional data quality checks. Each returns ``subject``, ``observed`` and ``passed`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.operators.universe import join_instruments
from panelwright.settings import QualityGateSettings

# Differences in mean returns below this threshold are treated as rounding error.
MIN_BIAS = 1e-9


def check_signal_replication(
    replication: DataFrame, gates: QualityGateSettings = QualityGateSettings()
) -> DataFrame:
    """Check that each region's signals correlate with the corresponding published factors."""
    is_correlated = f"observed >= {gates.factor_correlation}D"
    return _evaluate_check(
        replication, "concat(region, '/', signal)", "correlation", is_correlated
    )


def check_small_cap_delisting_bias(bias: DataFrame) -> DataFrame:
    """Check that delisting returns lower the mean return of the smallest size decile. Always returns one row."""
    smallest_decile = bias.selectExpr("max(IF(decile = 1, gap, NULL)) AS gap")
    return _evaluate_check(
        smallest_decile, "'decile_1'", "gap", f"observed < {-MIN_BIAS}D"
    )


def splits_leave_no_jump(
    total_returns: DataFrame, gates: QualityGateSettings = QualityGateSettings()
) -> DataFrame:
    """Check that the recomputed return matches the vendor's, within tolerance, on every split date."""
    within_tolerance = f"abs(observed) <= {gates.vendor_tolerance}D"
    split_days = total_returns.filter("has_split")
    return _evaluate_check(
        split_days,
        "concat(asset_id, '@', date)",
        "return_pit - return_vendor",
        within_tolerance,
    )


def check_delisted_coverage(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Check that every exchange and year has prices for equities that are no longer active."""
    asset_years = bars.selectExpr("asset_id", "year(date) AS year").distinct()
    equities = join_instruments(
        asset_years,
        assets.filter("asset_class = 'equity'"),
        "exchange_code",
        "is_active",
    )
    inactive_counts = aggregate(
        equities, ["exchange_code", "year"], "count_if(is_active IS NOT TRUE) AS n_dead"
    )
    return _evaluate_check(
        inactive_counts, "concat(exchange_code, '/', year)", "n_dead", "observed > 0"
    )


def _evaluate_check(
    rows: DataFrame, subject_expr: str, observed_expr: str, pass_condition: str
) -> DataFrame:
    observations = rows.selectExpr(
        f"{subject_expr} AS subject", f"double({observed_expr}) AS observed"
    )
    return observations.selectExpr("*", f"({pass_condition}) IS TRUE AS passed")
