"""Build the cleaned layer from raw bars and FX rates. Only invalid prices are dropped; suspect ones are flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import ASSET_DATE_WINDOW
from panelwright.functions.frames import aggregate
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.functions.numeric import is_positive
from panelwright.functions.tasks import repartition_if_large
from panelwright.operators.universe import join_instruments
from panelwright.settings import ScreenSettings

IS_VALID_BAR = f"{is_positive('close')} AND {is_positive('adjusted_close')}"
RETURN_FLAGS = ("clean", "extreme", "sentinel")
FLAG_COUNTS = {flag: f"count_if(return_flag = '{flag}')" for flag in RETURN_FLAGS}


def deduplicate_staged_bars(staged_bars: DataFrame) -> DataFrame:
    """Deduplicate staged bars by key, keeping the earliest arrival."""
    return deduplicate_by_key(staged_bars, tables.BAR_KEY, ["arrival"])


def filter_valid_bars(prices: DataFrame) -> DataFrame:
    """Return the bars whose close and adjusted close are both valid positive prices."""
    return prices.filter(IS_VALID_BAR)


def is_sentinel(settings: ScreenSettings) -> str:
    """Return a SQL predicate that matches bars with a vendor sentinel (placeholder) price."""
    return f"greatest(close, adjusted_close) > {settings.sentinel_price}D"


def daily_growth_expr(window: str = ASSET_DATE_WINDOW) -> str:
    """Return a SQL expression for the ratio of a valid bar's adjusted close to the previous bar's."""
    return f"adjusted_close / lag(adjusted_close) OVER ({window})"


def with_daily_returns(
    bars: DataFrame, settings: ScreenSettings = ScreenSettings()
) -> DataFrame:
    """Add ``daily_return``, ``log_return`` and ``return_flag`` to valid bars.

    Each return is computed against the previous bar regardless of its age. Missing dates are not filled.
    """
    with_growth = bars.selectExpr("*", f"{daily_growth_expr()} AS growth")
    return with_growth.selectExpr(
        "* EXCEPT (growth)",
        "growth - 1 AS daily_return",
        "ln(growth) AS log_return",
        f"""CASE WHEN {is_sentinel(settings)} THEN 'sentinel'
                 WHEN abs(growth - 1) > {settings.extreme_return}D THEN 'extreme'
                 ELSE 'clean' END AS return_flag""",
    )


def clean_prices(
    prices: DataFrame, assets: DataFrame, settings: ScreenSettings = ScreenSettings()
) -> DataFrame:
    """Return the valid bars of known instruments, with returns, flags and the exchange code."""
    bars = with_daily_returns(
        repartition_if_large(filter_valid_bars(prices), "asset_id"), settings
    )
    return join_instruments(bars, assets, "exchange_code").selectExpr(
        *tables.CLEAN_PRICES.columns
    )


def count_return_flags(cleaned_bars: DataFrame) -> DataFrame:
    """Count the cleaned bars with each return flag per exchange."""
    count_exprs = (f"{expr} AS n_{flag}" for flag, expr in FLAG_COUNTS.items())
    return aggregate(
        cleaned_bars, ["exchange_code"], "count(*) AS n_rows", *count_exprs
    )


def clean_fx(rates: DataFrame) -> DataFrame:
    """Return each currency pair's positive closing rates with their log returns."""
    prev_close = (
        "lag(close) OVER (PARTITION BY base_currency, quote_currency ORDER BY date)"
    )
    return rates.filter(is_positive("close")).selectExpr(
        "date",
        "base_currency",
        "quote_currency",
        "close AS rate",
        f"ln(close / {prev_close}) AS log_return",
    )
