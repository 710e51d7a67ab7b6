"""Distributed three-factor regressions, one per instrument."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import hint_shuffle_hash, broadcast_if_small
from panelwright.operators.factors import THREE_FACTORS, pivot_preferred_factors
from panelwright.operators.risk import resolve_market_regions
from panelwright.operators.universe import join_instruments

# Regressor column -> output column for its coefficient.
SLOPES = {"mkt_rf": "beta_mkt", "smb": "beta_smb", "hml": "beta_hml"}
MIN_OBSERVATIONS = 120
# The factors are numerically collinear if the determinant of their correlation matrix is below this value.
SINGULARITY_TOLERANCE = 1e-12


def factor_loadings(
    returns: DataFrame,
    regions: DataFrame,
    factors: DataFrame,
    exchanges: DataFrame,
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Fit an OLS regression of each instrument's unflagged daily excess returns on its region's factors.

    A single aggregation computes each instrument's covariance matrix, and Cramer's rule solves the normal
    equations in SQL. The estimates are null if a factor is constant or the factors are collinear.
    """
    market_regions = hint_shuffle_hash(
        regions.join(
            broadcast_if_small(resolve_market_regions(factors, exchanges)), "region"
        )
    )
    daily_factors = (
        pivot_preferred_factors(factors, "daily", THREE_FACTORS)
        .dropna()
        .withColumnRenamed("region", "market_region")
    )
    clean_returns = join_instruments(
        returns.filter("return_flag = 'clean' AND daily_return IS NOT NULL"),
        market_regions,
        "market_region",
    )
    observations = clean_returns.join(
        broadcast_if_small(daily_factors), ["market_region", "date"]
    )

    variables = [*SLOPES, "excess"]
    moments = aggregate(
        observations.selectExpr("*", "daily_return - rf AS excess"),
        ["asset_id", "market_region AS region"],
        "count(*) AS n_obs",
        *(f"avg({name}) AS mean_{name}" for name in variables),
        *(f"min({name}) < max({name}) AS {name}_varies" for name in variables),
        *(
            f"covar_pop({a}, {b}) AS {_covariance_column_name(a, b)}"
            for a, b in combinations_with_replacement(variables, 2)
        ),
    ).filter(f"n_obs >= {min_obs:d}")

    variance_product = " * ".join(
        _covariance_column_name(name, name) for name in SLOPES
    )
    is_solvable = " AND ".join(
        [
            *(f"{name}_varies" for name in SLOPES),
            f"determinant > {SINGULARITY_TOLERANCE}D * {variance_product}",
        ]
    )
    coefficients = moments.selectExpr(
        "*", f"{_determinant_expr(list(SLOPES))} AS determinant"
    ).selectExpr(
        "*",
        *(
            f"IF({is_solvable}, {_determinant_expr(['excess' if n == name else n for n in SLOPES])} / determinant, NULL)"
            f" AS {slope}"
            for name, slope in SLOPES.items()
        ),
    )
    fitted_mean = " + ".join(f"{slope} * mean_{name}" for name, slope in SLOPES.items())
    explained_variance = " + ".join(
        f"{slope} * {_covariance_column_name(name, 'excess')}"
        for name, slope in SLOPES.items()
    )
    return coefficients.selectExpr(
        "asset_id",
        "region",
        "n_obs",
        f"mean_excess - ({fitted_mean}) AS alpha",
        *SLOPES.values(),
        f"IF(excess_varies, try_divide({explained_variance}, {_covariance_column_name('excess', 'excess')}), NULL) AS r_squared",
    )


def _covariance_column_name(a: str, b: str) -> str:
    return "cov_{}_{}".format(*sorted((a, b)))


def _determinant_expr(columns: Sequence[str]) -> str:
    """Return SQL for the determinant of the 3x3 covariance matrix between the regressors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, column) for column in columns] for row in SLOPES
    )
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"
