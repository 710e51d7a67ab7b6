"""The incremental end-of-day refresh."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import (
    ASSET_DATE_WINDOW,
    ASSET_MONTH_WINDOW,
    MONTH_EXPR,
    NON_PANEL_EXCHANGES,
)
from panelwright.functions.frames import aggregate, filter_isin
from panelwright.functions.joins import hint_shuffle_hash
from panelwright.functions.keyed import KeyedBatch
from panelwright.functions.text import isin_expr
from panelwright.operators import cleaning
from panelwright.operators.universe import exclude_exchanges, join_instruments
from panelwright.plans import layers
from panelwright.plans.datasets import Datasets
from panelwright.plans.freshness import is_current, find_stale_exchanges
from panelwright.plans.prices import bulk_update_prices
from panelwright.plans.report import Report, save_sections
from panelwright.session import checkpoint_reliably
from panelwright.settings import Settings
from panelwright.store import Store


def refresh_database(
    store: Store,
    exchanges: Sequence[str] | None = None,
    day: date | None = None,
    settings: Settings = Settings(),
) -> Report:
    """Load the daily files, then refresh the calendar, cleaned layer, scores and panel for the affected exchanges.

    A missing table is first built in full. After that, each table is rebuilt only for its stale exchanges; rows of
    other exchanges are neither computed nor written. Staleness is tracked in the store, so a run interrupted at any
    point can be completed by rerunning it. If the cleaned layer and the panel are missing only this run's bars,
    only the instruments with new bars are recomputed.

    The report's rows are the full panel, with the number of cleaned bars added to each month and whether its
    exchange was refreshed.
    """
    # Build the panel last, so that an exchange counts as up to date only once all its tables are built.
    builders = {
        tables.CALENDAR: partial(layers.build_calendar, store),
        tables.CLEAN_PRICES: partial(layers.clean_prices, store, settings=settings),
        tables.QUALITY_SCORES: partial(layers.score_quality, store, settings=settings),
        tables.PANEL: partial(layers.build_panel, store, settings=settings),
    }
    for table, build in builders.items():
        if not store.has(table):
            build()
    previous_panel = store.read(tables.PANEL)
    was_current = all(
        is_current(store, table, settings, exchanges)
        for table in (tables.CLEAN_PRICES, tables.PANEL)
    )
    update_report = bulk_update_prices(store, exchanges, day)
    # A cleaned layer written by a stream has bars missing from the price table, so it can't be updated incrementally.
    if was_current and not store.has(tables.CLEANING_BAR_VERSIONS):
        builders[tables.CLEAN_PRICES] = partial(
            _update_clean_prices, store, update_report.rows, settings
        )
        builders[tables.PANEL] = partial(
            _update_panel, store, update_report.rows, settings
        )
    stale_by_table = {}
    for table, build in builders.items():
        stale_by_table[table] = find_stale_exchanges(store, table, settings, exchanges)
        if stale_by_table[table] != []:
            build(stale_by_table[table])

    refreshed_exchanges = stale_by_table[tables.PANEL]
    previous_counts = filter_isin(
        previous_panel, "exchange_code", refreshed_exchanges
    ).selectExpr(*tables.PANEL.key, "trading_days AS before")
    panel = store.read(tables.PANEL).join(
        previous_counts, list(tables.PANEL.key), "left"
    )
    is_refreshed = (
        "true"
        if refreshed_exchanges is None
        else isin_expr("exchange_code", refreshed_exchanges)
    )
    rows = panel.selectExpr(
        *tables.PANEL.columns,
        f"bigint(IF({is_refreshed}, greatest(trading_days - coalesce(before, 0), 0), 0)) AS n_added_bars",
        f"{is_refreshed} AS is_refreshed",
    )
    exchange_codes = (
        filter_isin(store.read(tables.ASSETS), "exchange_code", refreshed_exchanges)
        .select("exchange_code")
        .distinct()
    )
    added_counts = exchange_codes.join(
        aggregate(update_report.rows, ["exchange_code"], "count(*) AS added_bars"),
        "exchange_code",
        "left",
    )
    sections = [
        *save_sections(store, {"Touched exchanges": added_counts.fillna(0)}),
        *update_report.sections,
    ]
    counts = {
        **update_report.counts,
        "touched": "all" if refreshed_exchanges is None else refreshed_exchanges,
    }
    return Report("refresh_database", rows, counts, sections)


def _update_clean_prices(
    store: Store, added: DataFrame, settings: Settings, exchanges: Sequence[str] | None
) -> None:
    """Clean the valid new bars using adjacent stored bars as context, and upsert each new bar and the one after it."""
    data = Datasets(store, settings, exchanges)
    bar_columns = (*tables.BAR_KEY, *tables.PRICE_FIELDS, "volume", MONTH_EXPR)
    existing_bars = filter_isin(
        data[tables.CLEAN_PRICES], "exchange_code", exchanges
    ).selectExpr(*bar_columns, "false AS is_new")
    new_bars = cleaning.filter_valid_bars(added).selectExpr(
        *bar_columns, "true AS is_new"
    )
    month_key = ["asset_id", "month"]
    # Every month here has a valid bar, so a bar's previous and next bars are in its own month or an adjacent row's.
    months = aggregate(
        existing_bars.union(new_bars), month_key, "bool_or(is_new) AS gains"
    )
    is_near_expr = f"bool_or(gains) OVER ({ASSET_MONTH_WINDOW} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS is_near"
    affected_months = KeyedBatch(
        months.selectExpr(*month_key, is_near_expr).filter("is_near"), month_key
    )
    bars = (
        affected_months.narrow(existing_bars)
        .unionByName(new_bars)
        .selectExpr("*", f"is_new OR lag(is_new) OVER ({ASSET_DATE_WINDOW}) AS changes")
    )
    changed_bars = cleaning.with_daily_returns(bars, settings.screens).filter("changes")
    data.upsert(
        tables.CLEAN_PRICES,
        join_instruments(changed_bars, data.assets, "exchange_code"),
    )


def _update_panel(
    store: Store, added: DataFrame, settings: Settings, exchanges: Sequence[str] | None
) -> None:
    """Rebuild the panel rows of instruments with new bars. No instrument's rows depend on another's bars."""
    data = Datasets(store, settings, exchanges)
    updated_assets = hint_shuffle_hash(added.select("asset_id").distinct())
    bars = exclude_exchanges(data.clean_prices, NON_PANEL_EXCHANGES).join(
        updated_assets, "asset_id", "left_semi"
    )
    unchanged_rows = filter_isin(data[tables.PANEL], "exchange_code", exchanges).join(
        updated_assets, "asset_id", "left_anti"
    )
    data.replace(tables.PANEL, data.panel_of(bars, bars).unionByName(unchanged_rows))
