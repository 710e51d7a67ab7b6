"""Cross-region return correlations, adjusted for non-synchronous market closes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.functions.numeric import correlation
from panelwright.operators.universe import with_exchange
from panelwright.session import checkpoint_reliably

# Consecutive index of weekdays (Monday to Friday), counted from an arbitrary Monday.
_WEEKDAY_NUMBER = (
    "(datediff(date, DATE '1970-01-05') - weekday(date)) div 7 * 5 + weekday(date)"
)


def compute_region_returns(screened_bars: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Compute the equal-weighted mean of unflagged local returns by region and date, excluding weekends."""
    valid_bars = screened_bars.filter(
        "screen_flags = 0 AND daily_return IS NOT NULL AND weekday(date) < 5"
    )
    with_region = with_exchange(valid_bars, exchanges, "region").filter(
        "region IS NOT NULL"
    )
    return aggregate(
        with_region, ["region", "date"], "avg(daily_return) AS mean_return"
    )


def compute_cross_region_correlations(returns: DataFrame) -> DataFrame:
    """Correlate :func:`compute_region_returns` for each region pair at weekday lags -1, 0 and 1, and sum the three.

    A market reacts to after-hours news a day later, so only the sum captures the full co-movement.
    Data size is bounded by the exchange registry and the calendar, regardless of the number of bars.
    """
    daily_returns = checkpoint_reliably(
        returns.selectExpr("region", f"{_WEEKDAY_NUMBER} AS day", "mean_return")
    )
    region_b_expr = "explode(filter(regions, other -> other > region)) AS region_b"
    lagged_pairs = (
        daily_returns.withColumn(
            "regions", daily_returns.selectExpr("collect_set(region)").scalar()
        )
        .selectExpr(
            "region AS region_a", "day", "mean_return AS return_a", region_b_expr
        )
        .selectExpr("*", "explode(sequence(-1, 1)) AS lag_days")
        .selectExpr("* EXCEPT (day)", "day - lag_days AS day")
    )
    correlations = aggregate(
        lagged_pairs.join(
            daily_returns.toDF("region_b", "day", "return_b"),
            ["region_b", "day"],
            "left",
        ),
        ["region_a", "region_b", "lag_days"],
        "count(return_b) AS n_pairs",
        f"{correlation('return_a', 'return_b')} AS correlation",
    )
    pair_window = "OVER (PARTITION BY region_a, region_b)"
    sum_expr = f"IF(count(correlation) {pair_window} = 3, sum(correlation) {pair_window}, NULL) AS summed_correlation"
    return correlations.selectExpr("*", sum_expr)
