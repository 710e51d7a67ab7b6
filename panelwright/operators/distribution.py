"""Return distribution statistics and their sensitivity to outliers."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.ranking import percentile_of_ranked, with_group_rank
from panelwright.operators.panel import IS_PLAUSIBLE
from panelwright.session import checkpoint_reliably

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The rank error of percentile_approx is at most the row count divided by this value.
QUANTILE_ACCURACY = 5_000


def return_moments(monthly: DataFrame) -> DataFrame:
    """Compute the mean, population stddev, and bias-corrected skewness and excess kurtosis of plausible returns."""
    moments = monthly.filter(IS_PLAUSIBLE).selectExpr(
        "count(*) AS n",
        "double(count(*)) AS size",
        "avg(return_local) AS mean",
        "stddev_pop(return_local) AS std",
        "IF(min(return_local) < max(return_local), skewness(return_local), NULL) AS g1",
        "IF(min(return_local) < max(return_local), kurtosis(return_local), NULL) AS g2",
    )
    return moments.selectExpr(
        "n",
        "mean",
        "std",
        "IF(n >= 3, g1 * sqrt(size * (size - 1)) / (size - 2), NULL) AS skewness",
        "IF(n >= 4, ((size + 1) * g2 + 6) * (size - 1) / ((size - 2) * (size - 3)), NULL) AS excess_kurtosis",
    )


def return_histogram(monthly: DataFrame, num_bins: int = 200) -> DataFrame:
    """Compute an equal-width histogram of plausible returns, with empirical and fitted normal densities."""
    sample = _summarise_plausible_returns(monthly)
    has_variance = sample.counts["low"] != sample.counts["high"]
    low, high, mean, std = (
        f"{sample.counts[name]}D" if has_variance else "double(NULL)"
        for name in ("low", "high", "mean", "std")
    )
    bin_width = f"(({high} - {low}) / {num_bins})"
    binned_returns = sample.rows.selectExpr(
        f"least(floor({num_bins} * (value - {low}) / ({high} - {low})), {num_bins - 1}) AS id",
        "1 AS n",
    )
    all_bins = monthly.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "id", "0 AS n"
    )
    counts = aggregate(
        binned_returns.unionByName(all_bins).filter(str(has_variance)),
        ["int(id) AS bin"],
        "sum(n) AS n",
    )
    z_score = f"({low} + (bin + 0.5D) * {bin_width} - {mean}) / {std}"
    return counts.selectExpr(
        "bin",
        f"{low} + bin * {bin_width} AS lower_edge",
        f"{low} + (bin + 1) * {bin_width} AS upper_edge",
        "n",
        f"n / ({sample.counts['rows']} * {bin_width}) AS density",
        f"exp(-pow({z_score}, 2) / 2) / ({std} * sqrt(2 * pi())) AS normal_density",
    )


def compute_return_qq(monthly: DataFrame, num_points: int = 2000) -> DataFrame:
    """Compute Q-Q points: evenly spaced exact order statistics of plausible returns vs. fitted normal quantiles."""
    sample = _summarise_plausible_returns(monthly)
    row_count, mean, std = (sample.counts[name] for name in ("rows", "mean", "std"))
    ranks = [
        point * (row_count - 1) // (num_points - 1)
        for point in range(num_points if row_count else 0)
    ]
    normal_quantiles = [
        mean + std * NormalDist().inv_cdf((rank + 0.5) / row_count) for rank in ranks
    ]
    grid = pa.table(
        {
            "point": pa.array(range(len(ranks)), pa.int32()),
            "sample_rank": pa.array(ranks, pa.int64()),
            "theoretical": pa.array(normal_quantiles, pa.float64()),
        }
    )
    ranked_returns = with_group_rank(
        sample.rows, [], ["value", "tie_break"]
    ).selectExpr("rank - 1 AS sample_rank", "value AS observed")
    matched = ranked_returns.join(
        F.broadcast(monthly.sparkSession.createDataFrame(grid)), "sample_rank"
    )
    return matched.selectExpr("point", "sample_rank", "observed", "theoretical")


def flag_tail_returns(
    monthly: DataFrame, lower_quantile: float = 0.01, upper_quantile: float = 0.99
) -> DataFrame:
    """Flag returns outside their month's exact percentiles as ``low`` or ``high``, leaving the values unchanged."""
    returns = checkpoint_reliably(
        monthly.selectExpr("asset_id", "month", "return_local")
    )
    limits = aggregate(
        with_group_rank(returns, ["month"], ["return_local", "asset_id"]),
        ["month"],
        f"{percentile_of_ranked('return_local', lower_quantile)} AS lower_limit",
        f"{percentile_of_ranked('return_local', upper_quantile)} AS upper_limit",
    )
    # Safe to broadcast: one row per calendar month, regardless of panel size.
    return returns.join(F.broadcast(limits), "month").selectExpr(
        *returns.columns,
        "lower_limit",
        "upper_limit",
        "CASE WHEN return_local < lower_limit THEN 'low' WHEN return_local > upper_limit THEN 'high' END AS tail",
    )


def winsor_sensitivity(flagged_returns: DataFrame) -> DataFrame:
    """Compute raw, winsorized and trimmed return statistics for each month."""
    winsorized_return = "least(greatest(return_local, lower_limit), upper_limit)"
    return aggregate(
        flagged_returns,
        ["month"],
        "count(*) AS n",
        "max(lower_limit) AS lower_limit",
        "max(upper_limit) AS upper_limit",
        "count_if(tail = 'low') AS n_low",
        "count_if(tail = 'high') AS n_high",
        "avg(return_local) AS mean_raw",
        "stddev_samp(return_local) AS std_raw",
        f"avg({winsorized_return}) AS mean_winsorized",
        f"stddev_samp({winsorized_return}) AS std_winsorized",
        "avg(IF(tail IS NULL, return_local, NULL)) AS mean_trimmed",
    )


def estimate_return_quantiles(
    cleaned: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of daily returns per exchange and overall (labelled ``(all)``)."""
    returns = cleaned.filter("daily_return IS NOT NULL")
    percentiles_expr = f"array({', '.join(f'{pct:d}' for pct in percentiles)})"
    fractions_expr = f"array({', '.join(f'{pct / 100}D' for pct in percentiles)})"
    quantiles = aggregate(
        returns.selectExpr(
            "daily_return", "explode(array(exchange_code, '(all)')) AS exchange_code"
        ),
        ["exchange_code"],
        "count(*) AS n",
        f"percentile_approx(daily_return, {fractions_expr}, {QUANTILE_ACCURACY}) AS estimates",
    )
    exploded = quantiles.selectExpr(
        "*", f"inline(arrays_zip({percentiles_expr}, estimates)) AS (pct, estimate)"
    )
    return exploded.selectExpr("exchange_code", "pct", "n", "estimate")


def _summarise_plausible_returns(monthly: DataFrame) -> CountedCheckpoint:
    # Stale prices make many returns exactly 0; the hash tie-breaker spreads them across sort tasks to avoid skew.
    values = monthly.filter(IS_PLAUSIBLE).selectExpr(
        "return_local AS value", "hash(asset_id, month) AS tie_break"
    )
    return CountedCheckpoint(
        values,
        low="min(value)",
        high="max(value)",
        mean="avg(value)",
        std="stddev_pop(value)",
    )
