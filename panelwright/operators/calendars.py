"""Infer trading calendars from price bars and compare them with the published calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.conventions import NON_PANEL_EXCHANGES
from panelwright.functions.daymask import build_day_masks
from panelwright.functions.frames import aggregate
from panelwright.operators.universe import (
    exclude_exchanges,
    with_exchange,
    join_instruments,
)

IS_WEEKDAY = "weekday(date) < 5"


def count_daily_bars(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Return ``n_bars`` for every calendar day from an exchange's first raw bar through its last.

    Each instrument-month is packed into a bitmask before any shuffle or join, and instruments
    that traded on the same days are aggregated together.
    """
    day_masks = build_day_masks(prices, ["asset_id"])
    mask_counts = aggregate(
        join_instruments(
            day_masks, exclude_exchanges(assets, NON_PANEL_EXCHANGES), "exchange_code"
        ),
        ["exchange_code", "month", "days"],
        "count(*) AS n_assets",
    )
    trading_days = mask_counts.selectExpr(
        "*", "explode(sequence(1, 31)) AS day"
    ).filter("bit_get(days, day) = 1")
    sessions = aggregate(
        trading_days,
        ["exchange_code", "month + (day - 1) AS session"],
        "sum(n_assets) AS n_bars",
    )
    ranges = sessions.selectExpr(
        "*",
        "lead(session) OVER (PARTITION BY exchange_code ORDER BY session) - 1 AS until",
    )
    calendar_days = ranges.selectExpr(
        "*", "explode(sequence(session, coalesce(until, session))) AS date"
    )
    return calendar_days.selectExpr(
        "exchange_code", "date", "IF(date = session, n_bars, 0) AS n_bars"
    )


def trading_calendar(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Build each exchange's calendar, marking days with any raw bar, valid or not, as trading days."""
    return count_daily_bars(prices, assets).selectExpr(
        "exchange_code", "date", "n_bars > 0 AS is_trading_day"
    )


def summarise_calendars(calendar: DataFrame) -> DataFrame:
    """Return each exchange's date range and its counts of calendar days and trading days."""
    return aggregate(
        calendar,
        ["exchange_code"],
        "min(date) AS first_date",
        "max(date) AS last_date",
        "count(*) AS calendar_days",
        "count_if(is_trading_day) AS trading_days",
    )


def calendar_crosscheck(
    prices: DataFrame, assets: DataFrame, exchanges: DataFrame
) -> DataFrame:
    """Return the days where bars disagree with the published calendar, skipping exchanges without one."""
    daily_counts = with_exchange(
        count_daily_bars(prices, assets), exchanges, "holidays"
    ).filter("holidays IS NOT NULL")
    is_scheduled_open = f"({IS_WEEKDAY} AND array_contains(holidays, date) IS NOT TRUE)"
    return daily_counts.filter(f"{is_scheduled_open} <> (n_bars > 0)").selectExpr(
        "exchange_code",
        "date",
        "IF(n_bars = 0, 'no_bars', 'unexpected_bars') AS divergence",
        "n_bars",
    )
