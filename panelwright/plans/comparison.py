"""Jobs that fingerprint builds of the cleaned layer and compare them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import filter_isin
from panelwright.operators import cleaning, hash_tree, provenance
from panelwright.plans import layers
from panelwright.plans.datasets import Datasets
from panelwright.plans.freshness import is_current, find_stale_exchanges
from panelwright.plans.report import Report, save_sections
from panelwright.session import run_concurrently, checkpoint_reliably
from panelwright.settings import Settings
from panelwright.store import Store


def record_fingerprints(store: Store) -> Report:
    """Write the hash tree of the stored cleaned bars and a fingerprint for each exchange.

    Only exchanges whose bars changed since the last run are read. The report rows are the fingerprints.
    """
    stale_exchanges = find_stale_exchanges(store, tables.HASH_TREE)
    if stale_exchanges != []:
        changed_bars = filter_isin(
            _read_clean_prices(store), "exchange_code", stale_exchanges
        )
        Datasets(store, exchanges=stale_exchanges).replace(
            tables.HASH_TREE, hash_tree.build_hash_tree(changed_bars)
        )
    instrument_digests = store.read(tables.HASH_TREE).filter(
        f"level = {hash_tree.INSTRUMENT_LEVEL}"
    )
    result = store.replace(
        tables.FINGERPRINTS, provenance.merge_instrument_digests(instrument_digests)
    )
    return Report("record_fingerprints", result.rows, result.counts)


def diff_builds(store: Store, baseline: str) -> Report:
    """Write every cleaned bar that differs between this store and ``baseline``. The baseline is not modified.

    If a build has recorded fingerprints, its bars are read only where the hashes differ.
    """
    baseline_store = Store.open(store.spark, baseline)
    trees = _read_or_build_hash_tree(baseline_store), _read_or_build_hash_tree(store)
    changed_months = hash_tree.diff_months(*trees)
    metrics = {change: f"count_if(change = '{change}')" for change in hash_tree.CHANGES}
    differences = hash_tree.diff_bars(
        _read_clean_prices(baseline_store), _read_clean_prices(store), changed_months
    )
    result = store.replace(tables.BUILD_DIFFERENCES, differences, tally=metrics)
    sections = save_sections(
        store, {"Exchanges": hash_tree.summarise_diff(*trees, result.rows)}
    )
    return Report(
        "diff_builds",
        result.rows,
        {**result.counts, "months_compared": changed_months.counts["rows"]},
        sections,
    )


def preview_revisions(store: Store, settings: Settings = Settings()) -> Report:
    """Preview how applying the latest staged version of every bar would change the cleaned layer.

    The revised build and its diff are written to a separate store, whose location is reported in
    ``counts["store"]``. Raw tables are not modified.
    """
    revised_store = Store(
        store.spark,
        store.root.path(f"revisions/{uuid.uuid4().hex}"),
        store.root.location,
    )

    def build_baseline() -> None:
        if (
            stale_exchanges := find_stale_exchanges(
                store, tables.CLEAN_PRICES, settings
            )
        ) != []:
            layers.clean_prices(store, stale_exchanges, settings)
        record_fingerprints(store)

    def build_revised() -> None:
        prices = provenance.apply_price_revisions(
            store.read(tables.PRICES), store.read(tables.STAGED_PRICES)
        )
        revised_store.replace(
            tables.CLEAN_PRICES,
            cleaning.clean_prices(prices, store.read(tables.ASSETS), settings.screens),
        )
        record_fingerprints(revised_store)

    run_concurrently(store.spark, {"old": build_baseline, "new": build_revised})
    diff = diff_builds(revised_store, store.root.location)
    return Report(
        "preview_revisions",
        diff.rows,
        {**diff.counts, "store": revised_store.root.location},
        diff.sections,
    )


def _read_clean_prices(store: Store) -> DataFrame:
    if not store.has(tables.CLEAN_PRICES):
        raise ValueError(
            f"{store.root.location} has no cleaned layer. Clean its prices first."
        )
    return store.read(tables.CLEAN_PRICES)


def _read_or_build_hash_tree(store: Store) -> DataFrame:
    is_up_to_date = is_current(store, tables.HASH_TREE)
    return (
        store.read(tables.HASH_TREE)
        if is_up_to_date
        else checkpoint_reliably(hash_tree.build_hash_tree(_read_clean_prices(store)))
    )
