"""Jobs that maintain the instrument universe and the exchange registry."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import aggregate, filter_isin
from panelwright.functions.joins import CountedCheckpoint
from panelwright.operators import universe
from panelwright.operators.coverage import compute_price_date_ranges
from panelwright.plans.report import Report, save_sections
from panelwright.session import checkpoint_reliably
from panelwright.settings import SAMPLE_END
from panelwright.sources.symbols import read_registry, read_symbol_lists
from panelwright.store import Store

logger = logging.getLogger(__name__)


def build_universe(
    store: Store,
    exchanges: Sequence[str] | None = None,
    tier: int | None = None,
    as_of: date = SAMPLE_END,
    registry: str | None = None,
) -> Report:
    """Merge the landed lists of active and delisted symbols into the instrument universe.

    Processes ``exchanges`` if given, otherwise those up to ``tier``, otherwise all. They are selected from the stored
    exchange table or from a ``registry`` file, whose selected rows are inserted into that table without updating
    existing ones. The report's rows are the full universe with each instrument's ``outcome``.
    """
    all_exchanges = (
        store.read(tables.EXCHANGES)
        if registry is None
        else read_registry(store.spark, registry)
    )
    selected_exchanges = universe.choose_exchanges(all_exchanges, exchanges, tier)
    if registry is not None:
        store.insert_new(tables.EXCHANGES, selected_exchanges)
    symbols = checkpoint_reliably(
        read_symbol_lists(
            filter_isin(store.read(tables.PAYLOADS), "exchange_code", exchanges)
        )
    )
    merged = universe.merge_universe(
        store.read(tables.ASSETS),
        universe.classify_symbols(symbols, selected_exchanges),
        as_of,
    )
    metrics = {
        "active": "count_if(is_listed AND is_active)",
        "delisted": "count_if(is_listed AND is_active IS NOT TRUE)",
        "total": "count_if(is_listed)",
        "new": "count_if(outcome = 'new')",
        "updated": "count_if(outcome = 'updated')",
    }
    written = store.replace(
        tables.ASSETS, merged, keep=["outcome", "is_listed"], tally=metrics
    )
    failed_exchanges = selected_exchanges.join(
        universe.find_exchanges_with_active_list(symbols), "exchange_code", "left_anti"
    )
    details = {
        "Exchanges whose active list failed or is missing": failed_exchanges.selectExpr(
            "exchange_code"
        )
    }
    return Report(
        "build_universe",
        written.rows.drop("is_listed"),
        written.counts,
        save_sections(store, details),
    )


def bootstrap_registry(store: Store, as_of: date = SAMPLE_END) -> Report:
    """Bootstrap a store from only its landed symbol lists: infer the exchanges, then load their instruments.

    Exchanges that are already registered are left unchanged. The report has one row per exchange with a symbol list.
    """
    symbols = checkpoint_reliably(read_symbol_lists(store.read(tables.PAYLOADS)))
    inferred_exchanges = checkpoint_reliably(universe.infer_exchanges(symbols))
    inserted = store.insert_new(
        tables.EXCHANGES, inferred_exchanges.selectExpr("*", "false AS is_blacklisted")
    )
    universe_report = build_universe(store, as_of=as_of)
    asset_counts = aggregate(
        universe_report.rows,
        ["exchange_code"],
        "count(*) AS n_assets",
        "count_if(is_active) AS n_active",
    )
    rows = (
        store.read(tables.EXCHANGES)
        .selectExpr("exchange_code", "country_iso2", "default_currency")
        .join(
            inferred_exchanges.selectExpr("exchange_code", "n_entries"), "exchange_code"
        )
        .join(asset_counts, "exchange_code", "left")
    )
    skipped_exchanges = (
        symbols.selectExpr("exchange_code")
        .dropna()
        .distinct()
        .join(inferred_exchanges, "exchange_code", "left_anti")
    )
    sections = save_sections(
        store, {"Exchanges left out for want of an active list": skipped_exchanges}
    )
    counts = {
        "new_exchanges": inserted.counts["rows"],
        "instruments": universe_report.counts["rows"],
    }
    return Report("bootstrap_registry", rows.fillna(0), counts, sections)


def purge_exchanges(
    store: Store, exchanges: Sequence[str] | None = None, confirm: bool = False
) -> Report:
    """Delete the prices and load history of blacklisted exchanges. Without ``confirm``, only count them (dry run).

    Requested exchanges that are not blacklisted are ignored, and exchanges without bars keep their load log. The
    report lists, for every registered exchange, how many rows were or would be deleted and how many remain.
    """
    registry = store.read(tables.EXCHANGES)
    assets = store.read(tables.ASSETS)
    prices = store.read(tables.PRICES)
    load_log = store.read(tables.LOAD_LOG)
    target_exchanges = filter_isin(
        registry.filter("is_blacklisted"), "exchange_code", exchanges
    )
    target_assets = assets.join(target_exchanges, "exchange_code", "left_semi")
    to_purge = CountedCheckpoint(
        _count_rows_by_exchange(
            target_exchanges, target_assets, prices, load_log, "deleted"
        ).filter("price_rows_deleted > 0"),
        bars="coalesce(sum(price_rows_deleted), 0)",
    )
    if not confirm:
        logger.warning(
            "Nothing was deleted. Confirm the purge to delete %d bars.",
            to_purge.counts["bars"],
        )
    elif to_purge.counts["rows"]:
        # Delete from the load log first: once the bars are deleted, a retry could not identify the log rows to delete.
        store.delete(tables.LOAD_LOG, to_purge.rows.selectExpr("exchange_code"))
        store.delete(tables.PRICES, target_assets.selectExpr("asset_id"))
    remaining_counts = _count_rows_by_exchange(
        registry, assets, store.read(tables.PRICES), store.read(tables.LOAD_LOG), "left"
    )
    rows = to_purge.rows.join(remaining_counts, "exchange_code", "right").fillna(0)
    return Report(
        "purge_exchanges",
        rows,
        {"bars_deleted" if confirm else "bars_to_delete": to_purge.counts["bars"]},
    )


def _count_rows_by_exchange(
    registry: DataFrame,
    assets: DataFrame,
    prices: DataFrame,
    load_log: DataFrame,
    suffix: str,
) -> DataFrame:
    asset_ranges = universe.join_instruments(
        compute_price_date_ranges(prices), assets, "exchange_code"
    )
    bar_counts = aggregate(
        asset_ranges, ["exchange_code"], f"sum(n_bars) AS price_rows_{suffix}"
    )
    log_counts = aggregate(
        load_log, ["exchange_code"], f"count(*) AS log_rows_{suffix}"
    )
    exchange_codes = registry.selectExpr("exchange_code")
    return exchange_codes.join(bar_counts, "exchange_code", "left").join(
        log_counts, "exchange_code", "left"
    )
