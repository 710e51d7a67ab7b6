"""Convert returns and prices to USD and EUR. Rates are quoted as USD per unit of a currency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.conventions import MONTH_EXPR, major_currency, units_per_major
from panelwright.functions.asof import AsOfLookup
from panelwright.functions.frames import aggregate
from panelwright.functions.joins import broadcast_if_small
from panelwright.functions.numeric import compound_returns
from panelwright.operators.universe import with_exchange, join_instruments
from panelwright.settings import QualityGateSettings


def compute_monthly_fx_returns(rates: DataFrame) -> DataFrame:
    """Compute each currency's return against USD between the first and last cleaned rates of each month."""
    return aggregate(
        rates.filter("quote_currency = 'USD'"),
        ["base_currency AS currency", MONTH_EXPR],
        "max_by(rate, date) / min_by(rate, date) - 1 AS fx_return",
    )


def with_currency_returns(monthly_returns: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``fx_return``, ``return_usd`` and ``return_eur``. A month without rates gives null, not a zero FX return."""
    fx_returns = compute_monthly_fx_returns(rates)
    local_fx = broadcast_if_small(
        fx_returns.selectExpr("currency AS major", "month", "fx_return AS own_move")
    )
    euro_fx = broadcast_if_small(
        fx_returns.filter("currency = 'EUR'").selectExpr(
            "month", "fx_return AS euro_move"
        )
    )
    df = monthly_returns.selectExpr("*", f"{major_currency('currency')} AS major")
    df = df.join(local_fx, ["major", "month"], "left").join(euro_fx, "month", "left")
    return df.selectExpr(
        *monthly_returns.columns,
        "IF(currency = 'USD', 0, own_move) AS fx_return",
        f"IF(currency = 'USD', return_local, {compound_returns('return_local', 'own_move')}) AS return_usd",
        "try_divide(1 + return_usd, 1 + euro_move) - 1 AS return_eur",
    )


class UsdConverter:
    """As-of lookup of USD rates that handles minor currency units and redenominations."""

    _RETIREMENT = (
        "default_currency",
        "retired_currency",
        "retired_on",
        "retired_per_unit",
    )

    def __init__(
        self, rates: DataFrame, assets: DataFrame, exchanges: DataFrame
    ) -> None:
        self._rates = AsOfLookup(
            rates.filter("quote_currency = 'USD'"), "base_currency", "date", "rate"
        )
        self._assets = assets
        self._retirements = exchanges.filter("retired_per_unit > 0")

    def with_instrument_rates(self, df: DataFrame, **dates: str) -> DataFrame:
        """For each ``name=date``, add the USD value of one unit of the instrument's price as of that date.

        Also adds the instrument's ``exchange_code`` and ``currency``, and drops unknown instruments.
        """
        df = join_instruments(df, self._assets, "exchange_code", "currency")
        df = with_exchange(df, self._retirements, *self._RETIREMENT)
        for name, date in dates.items():
            is_redenominated = f"currency = retired_currency AND {date} >= retired_on"
            effective_currency = f"IF({is_redenominated}, default_currency, currency)"
            divisor = f"({units_per_major(effective_currency)} * IF({is_redenominated}, retired_per_unit, 1))"
            df = df.selectExpr("*", f"{major_currency(effective_currency)} AS _quoted")
            df = self._rates.attach(df, "_quoted", date, "_rate")
            df = df.selectExpr(
                "* EXCEPT (_quoted, _rate)",
                f"IF(_quoted = 'USD', 1, _rate) / {divisor} AS {name}",
            )
        return df.drop(*self._RETIREMENT)

    def with_euro_rates(self, df: DataFrame, **dates: str) -> DataFrame:
        """For each ``name=date``, add the USD value of one euro as of that date."""
        # A plain literal join key would be constant-folded, resulting in a nested-loop join.
        df = df.selectExpr("*", "explode(array('EUR')) AS _euro")
        for name, date in dates.items():
            df = self._rates.attach(df, "_euro", date, name)
        return df.drop("_euro")


def with_usd_prices(bars: DataFrame, converter: UsdConverter) -> DataFrame:
    """Add ``usd_rate``, ``close_usd`` and ``dollar_volume`` to the bars of known instruments."""
    return converter.with_instrument_rates(bars, usd_rate="date").selectExpr(
        "*",
        "close * usd_rate AS close_usd",
        "close * usd_rate * volume AS dollar_volume",
    )


def fx_triangulation(
    rates: DataFrame, settings: QualityGateSettings = QualityGateSettings()
) -> DataFrame:
    """Compare each cross rate with the rate implied by its two USD legs on the same day."""
    usd_rates = rates.filter("quote_currency = 'USD'")
    cross_rates = (
        rates.filter("base_currency <> 'USD' AND quote_currency <> 'USD'")
        .join(
            usd_rates.selectExpr("date", "base_currency", "rate AS base_leg"),
            ["date", "base_currency"],
            "left",
        )
        .join(
            usd_rates.selectExpr(
                "date", "base_currency AS quote_currency", "rate AS quote_leg"
            ),
            ["date", "quote_currency"],
            "left",
        )
    )
    return cross_rates.selectExpr(
        "date",
        "base_currency",
        "quote_currency",
        "rate AS direct_rate",
        "base_leg / quote_leg AS implied_rate",
        "try_divide(direct_rate, implied_rate) - 1 AS residual",
        f"coalesce(abs(residual) > {settings.cross_rate_tolerance}D, false) AS is_off",
    )
