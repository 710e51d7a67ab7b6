"""How the derived tables depend on the stored ones and on each other."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from threading import Lock
from typing import Any, Unpack

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.conventions import NON_PANEL_EXCHANGES
from panelwright.functions.frames import filter_isin
from panelwright.functions.joins import hint_shuffle_hash
from panelwright.functions.keyed import KeyedBatch
from panelwright.functions.tasks import repartition_if_large
from panelwright.functions.text import literals
from panelwright.operators import (
    calendars,
    cleaning,
    currency,
    delisting,
    entity_panels,
    identity,
    panel,
    point_in_time,
    portfolios,
    quality,
    restatements,
    returns,
    risk,
    routing,
    total_return,
)
from panelwright.operators.universe import (
    exclude_exchanges,
    with_factor_region,
    join_instruments,
)
from panelwright.plans.freshness import is_current, compute_input_digests
from panelwright.session import checkpoint_to_parquet, checkpoint_reliably
from panelwright.settings import Settings
from panelwright.store import Extras, Store, Written
from panelwright.tables import Table


def _dataset(derive: Callable[[Datasets], Any]) -> property:
    """A property that is derived once, also when the concurrent actions of a job ask for it together."""
    name = derive.__name__

    @wraps(derive)
    def get(self: Datasets) -> Any:
        with self._locks.setdefault(name, Lock()):
            if name not in self._derived:
                self._derived[name] = (
                    checkpoint_reliably(derive(self))
                    if name in self._shared
                    else derive(self)
                )
            return self._derived[name]

    return property(get)


class Datasets:
    """The tables of a store and everything that follows from them, as DataFrames.

    A derived table is read from the store only if it was built for all the exchanges asked for, with these
    settings, and none of its inputs has changed there since. Otherwise it is derived, as are those in ``rebuilding``.
    ``exchanges`` and the condition ``instruments`` narrow the instruments, and with them the bars, before
    anything is shuffled. ``shared`` names the properties that several actions will read, which are then computed
    once into a checkpoint.
    """

    def __init__(
        self,
        store: Store,
        settings: Settings = Settings(),
        exchanges: Sequence[str] | None = None,
        rebuilding: Sequence[Table] = (),
        shared: Sequence[str] = (),
        instruments: str | None = None,
    ) -> None:
        self.store = store
        self.settings = settings
        self._exchange_codes = exchanges
        self._rebuilding = rebuilding
        self._shared = shared
        self._instruments = instruments
        self._read: dict[Table, DataFrame] = {}
        self._derived: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> Datasets:
        """The datasets of an existing store, or of a plain folder of source tables, with default settings."""
        return cls(Store.open(spark, root))

    def __getitem__(self, table: Table) -> DataFrame:
        """The whole stored table, as it was when first asked for."""
        if table not in self._read:
            self._read[table] = self.store.read(table)
        return self._read[table]

    def among(self, instruments: str) -> Datasets:
        """The same datasets for only those instruments whose row meets a condition."""
        condition = f"({self._instruments or 'true'}) AND ({instruments})"
        narrowed = Datasets(
            self.store,
            self.settings,
            self._exchange_codes,
            self._rebuilding,
            instruments=condition,
        )
        narrowed._read = self._read
        return narrowed

    def is_stored(self, table: Table) -> bool:
        """Whether a derived table is read from the store."""
        return table not in self._rebuilding and is_current(
            self.store, table, self.settings, self._exchange_codes
        )

    def replace(
        self, table: Table, rows: DataFrame, **extras: Unpack[Extras]
    ) -> Written:
        """Store ``rows``, derived from these datasets, in place of the table's rows of their exchanges."""
        return self._vouched(
            table, self.store.replace(table, rows, self._exchange_codes, **extras)
        )

    def upsert(
        self, table: Table, rows: DataFrame, **extras: Unpack[Extras]
    ) -> Written:
        """Store ``rows``, derived from these datasets, in place of the table's rows with the same keys."""
        # The old origin goes first, or a stop after the write would leave it standing for the new rows.
        if self.store.has(table):
            self.store.vouch(
                table,
                dict.fromkeys(
                    compute_input_digests(
                        self.store, table, self.settings, self._exchange_codes
                    ),
                    "",
                ),
            )
        return self._vouched(table, self.store.upsert(table, rows, **extras))

    def narrowed(self, table: Table) -> DataFrame:
        """The stored rows of the chosen instruments."""
        is_whole = self._exchange_codes is None and self._instruments is None
        return (
            self[table]
            if is_whole or "asset_id" not in table.types
            else self._chosen.narrow(self[table])
        )

    @_dataset
    def assets(self) -> DataFrame:
        return filter_isin(
            self[tables.ASSETS], "exchange_code", self._exchange_codes
        ).filter(self._instruments or "true")

    @_dataset
    def _chosen(self) -> KeyedBatch:
        # Ids begin with their exchange, so the range of the chosen ones lets a scan skip the other exchanges.
        return KeyedBatch(self.assets.selectExpr("asset_id"), ["asset_id"])

    @_dataset
    def regions(self) -> DataFrame:
        """The instruments with their factor region."""
        return with_factor_region(self.assets, self[tables.EXCHANGES])

    @_dataset
    def prices(self) -> DataFrame:
        """The raw bars."""
        return self.narrowed(tables.PRICES)

    @_dataset
    def bars(self) -> DataFrame:
        """The bars with possible prices. Those of unknown instruments drop out where instruments are joined."""
        return self._stored_or(
            tables.CLEAN_PRICES, lambda: cleaning.filter_valid_bars(self.prices)
        )

    @_dataset
    def daily_returns(self) -> DataFrame:
        """:attr:`bars` with their returns and flags."""
        return self._stored_or(
            tables.CLEAN_PRICES,
            lambda: cleaning.with_daily_returns(
                repartition_if_large(self.bars, "asset_id"), self.settings.screens
            ),
        )

    @_dataset
    def clean_prices(self) -> DataFrame:
        """The cleaned layer: the known instruments' :attr:`daily_returns`, with their exchange."""
        return self._stored_or(
            tables.CLEAN_PRICES,
            lambda: cleaning.clean_prices(
                self.prices, self.assets, self.settings.screens
            ),
        )

    @_dataset
    def clean_fx(self) -> DataFrame:
        return self._stored_or(
            tables.CLEAN_FX, lambda: cleaning.clean_fx(self[tables.FX])
        )

    @_dataset
    def routed_rates(self) -> DataFrame:
        return self._stored_or(
            tables.ROUTED_RATES, lambda: routing.compute_routed_usd_rates(self.clean_fx)
        )

    @_dataset
    def conversion_rates(self) -> DataFrame:
        """The rates that prices and returns are converted with: as quoted, or routed if the settings say so."""
        return (
            checkpoint_to_parquet(routing.as_usd_quotes(self.routed_rates))
            if self.settings.route_rates
            else self.clean_fx
        )

    @_dataset
    def statement_observations(self) -> DataFrame:
        """Every version of every statement value."""
        sources = self[tables.STATEMENTS], self[tables.PAYLOADS]
        return self._stored_or(
            tables.STATEMENT_OBSERVATIONS,
            lambda: restatements.statement_observations(*sources, self.settings.lags),
        )

    @_dataset
    def statement_timeline(self) -> DataFrame:
        return self._stored_or(
            tables.STATEMENT_TIMELINE,
            lambda: restatements.fundamentals_timeline(self.statement_observations),
        )

    @_dataset
    def calendar(self) -> DataFrame:
        return self._stored_or(
            tables.CALENDAR,
            lambda: calendars.trading_calendar(self.prices, self.assets),
        )

    @_dataset
    def monthly_returns(self) -> DataFrame:
        return returns.monthly_returns(self.bars, self.assets)

    @_dataset
    def panel_returns(self) -> DataFrame:
        """The monthly returns of the panel's rows, without the cost of its other columns."""
        return exclude_exchanges(self.monthly_returns, NON_PANEL_EXCHANGES)

    @_dataset
    def market_series(self) -> DataFrame:
        return risk.market_series(
            self[tables.FACTORS], self[tables.EXCHANGES], self.settings.betas
        )

    @_dataset
    def daily_risk(self) -> DataFrame:
        """Rolling volatility and market correlation, for instruments with enough bars for a volatility."""
        betas = self.settings.betas
        paired = risk.join_market_returns(
            self.daily_returns, self.regions, self.market_series, betas.vol_min_obs
        )
        return risk.with_rolling_statistics(paired, betas)

    @_dataset
    def monthly_betas(self) -> DataFrame:
        return risk.monthly_betas(
            self.daily_returns, self.regions, self.market_series, self.settings.betas
        )

    @_dataset
    def panel(self) -> DataFrame:
        """The research panel. The stored cleaned bars are not shuffled for it, and raw ones once."""

        def derive() -> DataFrame:
            if self.is_stored(tables.CLEAN_PRICES):
                bars = daily = exclude_exchanges(self.clean_prices, NON_PANEL_EXCHANGES)
            else:
                bars = returns.repartition_by_instrument(
                    self.among(
                        f"exchange_code NOT IN ({literals(NON_PANEL_EXCHANGES)})"
                    ).bars
                )
                daily = cleaning.with_daily_returns(bars, self.settings.screens)
            return self.panel_of(bars, daily)

        return self._stored_or(tables.PANEL, derive)

    def panel_of(self, bars: DataFrame, daily: DataFrame) -> DataFrame:
        """The panel's rows for whole histories of valid ``bars``, which ``daily`` gives with their returns."""
        return panel.monthly_panel(
            returns.monthly_returns(bars, hint_shuffle_hash(self.assets)),
            risk.monthly_betas(
                daily, self.regions, self.market_series, self.settings.betas
            ),
            self.conversion_rates,
            self[tables.FACTORS],
            self[tables.EXCHANGES],
            self.settings.screens,
        )

    @_dataset
    def histories(self) -> DataFrame:
        """The span and flag counts of each instrument's cleaned bars."""
        return quality.compute_history_stats(self.clean_prices)

    @_dataset
    def quality_scores(self) -> DataFrame:
        return self._stored_or(
            tables.QUALITY_SCORES,
            lambda: quality.quality_scores(
                self.histories, self.calendar, self.settings.as_of
            ),
        )

    @_dataset
    def converter(self) -> currency.UsdConverter:
        return currency.UsdConverter(
            self.conversion_rates, self.assets, self[tables.EXCHANGES]
        )

    @_dataset
    def bars_with_total_returns(self) -> DataFrame:
        """:attr:`bars` with their rebuilt returns, placeholder bars included."""
        return total_return.with_total_returns(
            self.bars.selectExpr("asset_id", "date", "close", "adjusted_close"),
            self[tables.SPLITS],
            self[tables.DIVIDENDS],
            self.settings.screens,
        )

    @_dataset
    def total_returns(self) -> DataFrame:
        """The known instruments' priced bars with their rebuilt returns and index."""
        return join_instruments(
            self.bars_with_total_returns.filter("is_priced"), self.assets
        )

    @_dataset
    def compounded_months(self) -> DataFrame:
        """Monthly total returns in local currency."""
        daily = self._stored_or(
            tables.DAILY_LAYER, lambda: self.bars_with_total_returns
        )
        return total_return.compound_monthly_returns(daily.filter("is_priced"))

    @_dataset
    def converted_months(self) -> DataFrame:
        """:attr:`compounded_months` with their USD returns."""
        return total_return.with_converted_returns(
            self.compounded_months, self.converter
        )

    @_dataset
    def sized_months(self) -> DataFrame:
        """:attr:`converted_months` with the market value at each month's start."""
        return point_in_time.with_market_caps(
            self.converted_months,
            self[tables.STATEMENTS],
            self[tables.SPLITS],
            self.settings.lags,
        )

    @_dataset
    def market_caps(self) -> DataFrame:
        """The market values of :attr:`sized_months`, without the cost of its returns."""
        ends = total_return.get_month_end_bars(self.bars, self.settings.screens)
        rated = self.converter.with_instrument_rates(ends, end_rate="end_date")
        return point_in_time.with_market_caps(
            rated, self[tables.STATEMENTS], self[tables.SPLITS], self.settings.lags
        )

    @_dataset
    def equity_months(self) -> DataFrame:
        """The :attr:`sized_months` of equities, with their factor region: what portfolios are formed from."""
        equities = self.among("asset_class = 'equity'")
        return join_instruments(
            equities.sized_months, equities.regions, "region"
        ).selectExpr(
            "asset_id",
            "month",
            "region",
            "return_pit",
            "return_usd",
            "mktcap_local",
            "mktcap_beg",
        )

    @_dataset
    def market_lead_lag(self) -> DataFrame:
        return portfolios.market_lead_lag(
            portfolios.value_weighted_returns(self.equity_months), self[tables.FACTORS]
        )

    @_dataset
    def delisting_returns(self) -> DataFrame:
        delisted = self.among("delist_date IS NOT NULL")
        return self._stored_or(
            tables.DELISTING_RETURNS,
            lambda: delisting.delisting_returns(
                self.assets, delisted.compounded_months, self.settings.delisting
            ),
        )

    @_dataset
    def listings(self) -> DataFrame:
        return self._stored_or(
            tables.LISTINGS,
            lambda: checkpoint_reliably(
                identity.build_listing_intervals(
                    self.bars, self.assets, self[tables.SYMBOL_HISTORY]
                )
            ),
        )

    @_dataset
    def listing_matches(self) -> DataFrame:
        """The evidence that links :attr:`listings`."""
        return checkpoint_reliably(identity.match_listings(self.listings))

    @_dataset
    def entities(self) -> DataFrame:
        return self._stored_or(
            tables.ENTITIES,
            lambda: checkpoint_reliably(
                identity.resolve_entities(self.listing_matches)
            ),
        )

    @_dataset
    def companies(self) -> DataFrame:
        return self._stored_or(
            tables.COMPANIES,
            lambda: identity.group_companies(self.listings, self.entities),
        )

    @_dataset
    def primary_listings(self) -> DataFrame:
        return identity.primary_listings(
            self.listings,
            self.entities,
            self.bars,
            self[tables.EXCHANGES],
            self.converter,
        )

    @_dataset
    def entity_panel(self) -> DataFrame:
        def derive() -> DataFrame:
            lines = checkpoint_reliably(
                self.listings.join(self.primary_listings, "listing_id")
            )
            months = entity_panels.compute_entity_monthly_returns(
                lines, self.bars_with_total_returns.filter("is_priced"), self.converter
            )
            return entity_panels.entity_panel(
                months,
                lines,
                self.companies,
                self.market_caps,
                self.assets,
                self.settings.delisting,
            )

        return self._stored_or(tables.ENTITY_PANEL, derive)

    def _stored_or(self, table: Table, derive: Callable[[], DataFrame]) -> DataFrame:
        if not self.is_stored(table):
            return derive()
        if "exchange_code" in table.types and (
            self._instruments is None or "asset_id" not in table.types
        ):
            return filter_isin(self[table], "exchange_code", self._exchange_codes)
        return self.narrowed(table)

    def _vouched(self, table: Table, written: Written) -> Written:
        self.store.vouch(
            table,
            compute_input_digests(
                self.store, table, self.settings, self._exchange_codes
            ),
        )
        return written
