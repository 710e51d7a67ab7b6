"""Jobs that each build one derived table. A report's ``rows`` are the rows that the job wrote."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from panelwright import tables
from panelwright.functions.frames import aggregate
from panelwright.operators import (
    calendars,
    distribution,
    panel,
    screens,
    split_diagnosis,
    total_return,
)
from panelwright.operators.cleaning import FLAG_COUNTS
from panelwright.plans.datasets import Datasets
from panelwright.plans.prices import merge_staged_prices
from panelwright.plans.report import Report, save_sections
from panelwright.session import checkpoint_reliably
from panelwright.settings import Settings
from panelwright.store import Store


def build_calendar(store: Store, exchanges: Sequence[str] | None = None) -> Report:
    """Infer each exchange's trading days from the raw bars and upsert them into the calendar table."""
    data = Datasets(store, exchanges=exchanges, rebuilding=[tables.CALENDAR])
    metrics = {"trading_days": "count_if(is_trading_day)"}
    written = data.upsert(tables.CALENDAR, data.calendar, tally=metrics)
    sections = save_sections(
        store, {"Calendars": calendars.summarise_calendars(written.rows)}
    )
    return Report("build_calendar", written.rows, written.counts, sections)


def clean_prices(
    store: Store,
    exchanges: Sequence[str] | None = None,
    settings: Settings = Settings(),
) -> Report:
    """Rebuild the cleaned bars for the given exchanges (all by default), leaving other exchanges unchanged."""
    data = Datasets(store, settings, exchanges, rebuilding=[tables.CLEAN_PRICES])
    written = data.replace(tables.CLEAN_PRICES, data.clean_prices, tally=FLAG_COUNTS)
    return Report("clean_prices", written.rows, written.counts)


def refresh_exchange(
    store: Store, exchange: str, settings: Settings = Settings()
) -> Report:
    """Merge the staged bars into the raw prices, then rebuild one exchange's cleaned bars."""
    merge_staged_prices(store)
    return clean_prices(store, [exchange], settings)


def clean_fx(store: Store) -> Report:
    """Build the cleaned exchange rates."""
    data = Datasets(store, rebuilding=[tables.CLEAN_FX])
    written = data.replace(tables.CLEAN_FX, data.clean_fx)
    return Report("clean_fx", written.rows, written.counts)


def route_usd_rates(store: Store) -> Report:
    """Build daily USD rates for every quoted currency, using cross rates where there is no direct quote."""
    data = Datasets(store, rebuilding=[tables.ROUTED_RATES])
    metrics = {
        "indirect": "count_if(n_steps > 1)",
        "unreachable": "count_if(route IS NULL)",
    }
    written = data.replace(tables.ROUTED_RATES, data.routed_rates, tally=metrics)
    return Report("route_usd_rates", written.rows, written.counts)


def build_panel(
    store: Store,
    exchanges: Sequence[str] | None = None,
    settings: Settings = Settings(),
) -> Report:
    """Rebuild the monthly panel for the given exchanges (all by default), leaving other exchanges unchanged."""
    data = Datasets(store, settings, exchanges, rebuilding=[tables.PANEL])
    written = data.replace(
        tables.PANEL, data.panel, tally={"with_beta": "count(beta_local)"}
    )
    sections = save_sections(store, {"Panel": panel.profile_panel(written.rows)})
    return Report("build_panel", written.rows, written.counts, sections)


def score_quality(
    store: Store,
    exchanges: Sequence[str] | None = None,
    as_of: date | None = None,
    settings: Settings = Settings(),
) -> Report:
    """Score each instrument's price history as of a date (``settings.as_of`` by default) and upsert the scores."""
    data = Datasets(
        store,
        replace(settings, as_of=as_of or settings.as_of),
        exchanges,
        [tables.QUALITY_SCORES],
    )
    total_score_expr = "IF(dimension = 'total', score, NULL)"
    metrics = {
        f"{stat}_total": f"{stat}({total_score_expr})"
        for stat in ("mean", "median", "min", "max")
    }
    written = data.upsert(tables.QUALITY_SCORES, data.quality_scores, tally=metrics)
    return Report("score_quality", written.rows, written.counts)


def screen_instruments(store: Store) -> Report:
    """Flag the instruments that are common equity."""
    screened = screens.apply_static_screens(
        store.read(tables.ASSETS), store.read(tables.EXCHANGES)
    )
    metrics = {
        "wrong_type": "count_if(NOT type_ok)",
        "telltale_name": "count_if(type_ok AND NOT is_common_equity)",
        "common_equity": "count_if(is_common_equity)",
    }
    written = store.replace(tables.ASSET_SCREENS, screened, tally=metrics)
    return Report("screen_instruments", written.rows, written.counts)


def screen_bars(store: Store, settings: Settings = Settings()) -> Report:
    """Flag penny prices, spike reversals, and extreme, stale and placeholder prices in the cleaned bars."""
    data = Datasets(store, settings)
    flagged = screens.with_screen_flags(
        data.clean_prices, data[tables.EXCHANGES], settings.screens
    )
    written = store.replace(tables.SCREENED_BARS, flagged, tally=screens.SCREEN_COUNTS)
    return Report("screen_bars", written.rows, written.counts)


def build_total_returns(store: Store, settings: Settings = Settings()) -> Report:
    """Recompute daily total returns and the total return index from traded closes, splits and dividends."""
    written = store.replace(
        tables.TOTAL_RETURNS, Datasets(store, settings).total_returns
    )
    return Report("build_total_returns", written.rows, written.counts)


def reconcile_returns(store: Store, settings: Settings = Settings()) -> Report:
    """Write the days on which recomputed and vendor returns diverge, and report pass or fail per instrument."""
    daily_returns = checkpoint_reliably(
        Datasets(store, settings).total_returns.selectExpr(
            *tables.DIVERGENT_DAYS.columns
        )
    )
    written = store.replace(
        tables.DIVERGENT_DAYS,
        total_return.find_divergent_days(daily_returns, settings.gates),
    )
    results = total_return.reconcile_returns(daily_returns, settings.gates)
    sections = save_sections(
        store, {"Instruments": aggregate(results, ["passed"], "count(*) AS n_assets")}
    )
    return Report(
        "reconcile_returns",
        results,
        {"divergent_days": written.counts["rows"]},
        sections,
    )


def diagnose_splits(store: Store, settings: Settings = Settings()) -> Report:
    """Classify splits as confirmed, unconfirmed, missed or misdated, and write them with the actual date and ratio."""
    daily_returns = Datasets(store, settings).total_returns
    metrics = {
        diagnosis: f"count_if(diagnosis = '{diagnosis}')"
        for diagnosis in split_diagnosis.DIAGNOSES
    }
    findings = split_diagnosis.diagnose_splits(
        daily_returns, settings.splits, settings.screens
    )
    written = store.replace(tables.SPLIT_FINDINGS, findings, tally=metrics)
    return Report("diagnose_splits", written.rows, written.counts)


def build_delisting_returns(store: Store, settings: Settings = Settings()) -> Report:
    """Compute the delisting return of every delisted instrument, imputing it for failed firms."""
    data = Datasets(store, settings, rebuilding=[tables.DELISTING_RETURNS])
    metrics = {
        flag: f"count_if(delisting_flag = '{flag}')"
        for flag in ("realized", "imputed", "missing")
    }
    written = data.replace(
        tables.DELISTING_RETURNS, data.delisting_returns, tally=metrics
    )
    return Report("build_delisting_returns", written.rows, written.counts)


def flag_return_tails(store: Store, lower: float = 0.01, upper: float = 0.99) -> Report:
    """Flag monthly returns outside their month's percentile bounds, without modifying the returns."""
    flags = distribution.flag_tail_returns(Datasets(store).panel_returns, lower, upper)
    written = store.replace(tables.TAIL_FLAGS, flags, tally={"flagged": "count(tail)"})
    sections = save_sections(
        store, {"Sensitivity": distribution.winsor_sensitivity(written.rows)}
    )
    return Report("flag_return_tails", written.rows, written.counts, sections)
