"""Ingestion jobs that span multiple feeds: file landing, the full load and legacy export migration."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import BENCHMARK_EXCHANGES, INGESTION_ORDER, SHARE_CLASSES
from panelwright.functions.frames import (
    aggregate,
    create_single_row_df,
    union_all,
    filter_isin,
)
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.operators import provenance
from panelwright.operators.universe import choose_exchanges
from panelwright.plans import histories, series
from panelwright.plans.report import Report, save_sections
from panelwright.plans.stages import run_stages
from panelwright.plans.universe import build_universe
from panelwright.session import run_concurrently
from panelwright.settings import SAMPLE_END
from panelwright.sources import legacy
from panelwright.sources.landing import list_responses, read_responses
from panelwright.store import Store, Written

LOADED_TABLES = (
    tables.ASSETS,
    tables.PRICES,
    tables.SPLITS,
    tables.DIVIDENDS,
    tables.FX,
    tables.FACTORS,
    tables.MACRO,
)


def land_files(
    store: Store,
    folder: str,
    vintages: Sequence[str] | None = None,
    feeds: Sequence[str] | None = None,
    exchanges: Sequence[str] | None = None,
) -> Report:
    """Append a landing folder's response files to the payload table, deduplicated by arrival. Only new files are read.

    Daily runs should pass ``vintages`` or ``feeds`` to avoid listing millions of older files.
    """
    files = list_responses(store.spark, folder, vintages, feeds, exchanges)
    unique_files = deduplicate_by_key(
        files, tables.PAYLOADS.key, ["n_bytes = 0", "fetched_at", "path"]
    )
    new_files = unique_files.join(store.read(tables.PAYLOADS), "arrival", "left_anti")
    inserted = store.append(tables.PAYLOADS, read_responses(new_files, folder))
    return Report("land_files", inserted.rows, {"added": inserted.counts["rows"]})


def record_manifest(store: Store) -> Report:
    """Append the digest of each landed response missing from the manifest. The report rows are the full manifest."""
    new_payloads = store.read(tables.PAYLOADS).join(
        store.read(tables.MANIFEST), "arrival", "left_anti"
    )
    inserted = store.append(
        tables.MANIFEST, provenance.build_payload_manifest(new_payloads)
    )
    return Report(
        "record_manifest",
        store.read(tables.MANIFEST),
        {"added": inserted.counts["rows"]},
    )


def load_all_feeds(
    store: Store,
    exchanges: Sequence[str] | None = None,
    tier: int | None = None,
    as_of: date = SAMPLE_END,
    run_id: str | None = None,
) -> Report:
    """Load all feeds sequentially, so each stage can read the output of earlier stages.

    The report rows give each loaded table's row count before and after the load.
    """
    selected_codes, allowed_codes = None, None
    if exchanges is not None or tier is not None:
        selected_exchanges = choose_exchanges(
            store.read(tables.EXCHANGES), exchanges, tier
        )
        is_blacklisted = dict(
            selected_exchanges.selectExpr("exchange_code", "is_blacklisted").collect()
        )
        selected_codes, allowed_codes = list(is_blacklisted), [
            code for code in is_blacklisted if not is_blacklisted[code]
        ]
    benchmark_codes = [
        code
        for code in BENCHMARK_EXCHANGES
        if selected_codes is None or code in selected_codes
    ]
    stages = {
        "universe": partial(build_universe, store, exchanges, tier, as_of),
        "prices": partial(
            histories.backfill_prices, store, allowed_codes, SHARE_CLASSES
        ),
        "indices_and_bonds": partial(histories.backfill_prices, store, benchmark_codes),
        "splits": partial(histories.load_splits, store, allowed_codes),
        "dividends": partial(histories.load_dividends, store, allowed_codes),
        "rates": partial(series.load_fx_rates, store),
        "factors": partial(series.load_factors, store),
        "macro": partial(series.load_macro, store),
    }

    def snapshot_tables(is_after: bool) -> list[DataFrame]:
        return [
            store.read(t).selectExpr(
                f"'{t.name}' AS table_name", f"{is_after} AS is_after"
            )
            for t in LOADED_TABLES
        ]

    before = snapshot_tables(is_after=False)
    stage_results = run_stages(store, "load_all_feeds", stages, run_id)
    table_names = ", ".join(f"'{table.name}'" for table in LOADED_TABLES)
    placeholder_rows = create_single_row_df(
        store.spark, f"explode(array({table_names})) AS table_name", "NULL AS is_after"
    )
    row_counts = aggregate(
        union_all([*before, *snapshot_tables(is_after=True), placeholder_rows]),
        ["table_name"],
        "count_if(NOT is_after) AS rows_before",
        "count_if(is_after) - count_if(NOT is_after) AS rows_added",
        "count_if(is_after) AS rows_after",
    )
    sections = save_sections(store, {"Table sizes": row_counts})
    return Report("load_all_feeds", sections[0].rows, stage_results, sections)


def migrate_legacy_csv(
    store: Store, folder: str | None = None, as_of: date = SAMPLE_END
) -> Report:
    """Import a legacy CSV export of the US market.

    The export is read from the landed payloads or, for files too large to land, from ``universe.csv``,
    ``prices.csv``, ``splits.csv`` and ``dividends.csv`` in ``folder``. The report contains all inserted rows,
    with their destination table in the ``target`` column.
    """
    export_reader = legacy.make_payload_export_reader(store.read(tables.PAYLOADS))
    if folder is not None:
        export_reader = legacy.make_folder_export_reader(
            store.spark, folder, otherwise=export_reader
        )
    readers = {
        tables.ASSETS: partial(legacy.read_universe, as_of=as_of),
        tables.PRICES: legacy.read_prices,
        tables.SPLITS: legacy.read_splits,
        tables.DIVIDENDS: legacy.read_dividends,
    }

    def load_table(table: tables.Table) -> Written:
        has_null_key = " OR ".join(f"{name} IS NULL" for name in table.key)
        records = CountedCheckpoint(
            readers[table](export_reader), rejected=f"count_if({has_null_key})"
        )
        inserted = store.insert_new(
            table,
            deduplicate_by_key(
                records.rows.filter(f"NOT ({has_null_key})"), table.key, INGESTION_ORDER
            ),
        )
        return Written(
            inserted.rows,
            {"added": inserted.counts["rows"], "rejected": records.counts["rejected"]},
        )

    if filter_isin(
        store.read(tables.EXCHANGES), "exchange_code", [legacy.EXCHANGE]
    ).isEmpty():
        store.append(tables.EXCHANGES, legacy.build_legacy_exchange(store.spark))
    results = run_concurrently(
        store.spark, {table: partial(load_table, table) for table in readers}
    )
    inserted_dfs = (
        results[table].rows.selectExpr(f"'{table.name}' AS target", "*")
        for table in readers
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), inserted_dfs
    )
    return Report(
        "migrate_legacy_csv",
        combined_df,
        {table.name: results[table].counts for table in readers},
    )


def compact_table(store: Store, table: str) -> Report:
    """Compact an incrementally loaded table into a single folder. Its old folders are no longer referenced."""
    target_table = {t.name: t for t in tables.ALL_TABLES}[table]
    result = store.compact(target_table)
    return Report(
        "compact_table",
        result.rows,
        {**result.counts, "folders_in_use": store.folders_in_use(target_table)},
    )
