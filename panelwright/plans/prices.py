"""Insert-only loads of the price table from staging and the exchanges' daily files. Existing bars are never updated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import INGESTION_ORDER, PSEUDO_EXCHANGES
from panelwright.functions.frames import aggregate, filter_isin
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.operators.cleaning import deduplicate_staged_bars
from panelwright.operators.universe import (
    match_tickers,
    exclude_blacklisted,
    exclude_exchanges,
)
from panelwright.plans.report import Report, save_sections
from panelwright.session import checkpoint_reliably
from panelwright.sources import market_data
from panelwright.store import Store


def merge_staged_prices(store: Store) -> Report:
    """Insert the first version of each staged bar missing from the price table, and report the inserted bars."""
    staged = deduplicate_staged_bars(store.read(tables.STAGED_PRICES))
    inserted = store.insert_new(
        tables.PRICES,
        staged.selectExpr("*", "substring_index(asset_id, ':', 1) AS exchange_code"),
    )
    return Report(
        "merge_staged_prices", inserted.rows, {"added": inserted.counts["rows"]}
    )


def bulk_update_prices(
    store: Store, exchanges: Sequence[str] | None = None, day: date | None = None
) -> Report:
    """Insert new bars from the landed daily files, for one day or all days, and report the inserted bars."""
    files = filter_isin(
        select_bulk_files(store, store.read(tables.PAYLOADS)),
        "exchange_code",
        exchanges,
    )
    if day is not None:
        files = files.filter(f"startswith(source_key, '{day:%Y-%m-%d}')")
    files = checkpoint_reliably(files)
    inserted = store.insert_new(tables.PRICES, extract_bulk_bars(store, files))

    received = aggregate(
        market_data.read_bulk_bars(files), ["exchange_code"], "count(*) AS received"
    )
    exchange_counts = received.join(
        aggregate(inserted.rows, ["exchange_code"], "count(*) AS added"),
        "exchange_code",
        "left",
    )
    failed_files = files.filter("entries IS NULL").selectExpr(
        *market_data.RESPONSE_METADATA_COLUMNS
    )
    details = {
        "Bars per exchange": exchange_counts.fillna(0),
        "Failed files": failed_files,
    }
    return Report(
        "bulk_update_prices",
        inserted.rows,
        {"added": inserted.counts["rows"]},
        save_sections(store, details),
    )


def select_bulk_files(store: Store, payloads: DataFrame) -> DataFrame:
    """Return the parsed daily files, excluding pseudo-exchanges and blacklisted exchanges."""
    eligible_payloads = exclude_blacklisted(
        exclude_exchanges(payloads, PSEUDO_EXCHANGES), store.read(tables.EXCHANGES)
    )
    return market_data.parse_bulk_files(eligible_payloads)


def extract_bulk_bars(store: Store, files: DataFrame) -> DataFrame:
    """Return the bars in ``files`` that match a known instrument, deduplicated to the first version of each."""
    bars = deduplicate_by_key(
        market_data.read_bulk_bars(files),
        ["exchange_code", "ticker", "date"],
        INGESTION_ORDER,
    )
    return match_tickers(bars, store.read(tables.ASSETS))
