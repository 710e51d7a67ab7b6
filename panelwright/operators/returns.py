"""Monthly aggregations of daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.conventions import MONTH_EXPR
from panelwright.functions.frames import aggregate
from panelwright.functions.numeric import median_of_sorted
from panelwright.functions.tasks import repartition_if_large
from panelwright.operators.universe import join_instruments

# One slot per day keeps the buffer fixed-width for hash aggregation. Collecting a list would make Spark sort all bars.
_CLOSE_BY_DAY = f"array({', '.join(f'max(close) FILTER (WHERE day = {day})' for day in range(1, 32))})"


def repartition_by_instrument(bars: DataFrame) -> DataFrame:
    """Repartition closes and volumes by instrument in a single shuffle that all consumers in a plan can reuse.

    The values are packed into one array for the shuffle. Separate columns would be pruned differently for each
    consumer, and Spark would scan and shuffle the bars once per consumer.
    """
    value_cols = ("close", "adjusted_close", "volume")
    keyed_bars = bars.filter("asset_id IS NOT NULL AND date IS NOT NULL")
    packed = keyed_bars.selectExpr(
        "asset_id", "date", f"array({', '.join(value_cols)}) AS bar"
    ).repartition("asset_id")
    unpack_exprs = (f"bar[{i}] AS {name}" for i, name in enumerate(value_cols))
    return repartition_if_large(packed, "asset_id").selectExpr(
        "asset_id", "date", *unpack_exprs
    )


def aggregate_monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate valid bars to one row per instrument and month.

    The return is measured from the month's first bar to its last, so it excludes the change from the previous
    month's close. See :mod:`panelwright.operators.total_return` for compounded month-end to month-end returns.
    """
    monthly = aggregate(
        bars.selectExpr("*", "dayofmonth(date) AS day"),
        ["asset_id", MONTH_EXPR],
        "min(date) AS first_date",
        "max(date) AS last_date",
        "int(count(*)) AS trading_days",
        "max_by(adjusted_close, date) / min_by(adjusted_close, date) - 1 AS return_local",
        "avg(volume) AS mean_volume",
        f"sort_array({_CLOSE_BY_DAY}, false) AS closes",
    )
    return monthly.selectExpr(
        "* EXCEPT (closes)",
        f"{median_of_sorted('closes', 'trading_days')} AS median_price_local",
    )


def monthly_returns(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Return monthly aggregates for instruments in ``assets``, with their exchange, asset class and currency."""
    instrument_cols = ("exchange_code", "asset_class", "currency")
    return join_instruments(
        aggregate_monthly_bars(bars), assets, *instrument_cols
    ).selectExpr(
        "asset_id",
        "month",
        *instrument_cols,
        "return_local",
        "median_price_local",
        "mean_volume",
        "trading_days",
    )


def liquidity_measures(cleaned_bars: DataFrame) -> DataFrame:
    """Compute the monthly share of zero-volume days and the price impact per unit of traded value (Amihud 2002)."""
    price_impact_expr = "IF(volume > 0, abs(daily_return) / (close * volume), NULL)"
    return aggregate(
        cleaned_bars,
        ["asset_id", MONTH_EXPR],
        "count(*) AS n_bars",
        "try_divide(count_if(volume = 0), count(volume)) AS zero_volume_share",
        f"count({price_impact_expr}) AS n_traded",
        f"avg({price_impact_expr}) AS illiquidity",
    )
