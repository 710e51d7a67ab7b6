"""Streaming ingestion and cleaning of daily bars.

Late bars are always accepted, and the version with the lowest ``arrival`` takes precedence even if it is
delivered last. A watermark would drop such bars. Instead, each stream appends incoming versions to a history table,
selects the earliest version of each key in the micro-batch, and upserts it into the target table. This is
idempotent and independent of batch order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelwright import tables
from panelwright.conventions import ASSET_DATE_WINDOW, PRECEDING_ROWS_FRAME, MONTH_EXPR
from panelwright.functions.frames import aggregate
from panelwright.functions.keyed import KeyedBatch
from panelwright.operators import cleaning
from panelwright.operators.universe import join_instruments
from panelwright.plans import layers
from panelwright.plans.datasets import Datasets
from panelwright.plans.freshness import compute_input_digests, find_stale_exchanges
from panelwright.plans.prices import extract_bulk_bars, select_bulk_files
from panelwright.session import checkpoint_reliably
from panelwright.settings import Settings
from panelwright.store import Store
from panelwright.streaming.inbox import Inbox
from panelwright.streaming.neighbours import union_with_origin, get_bars_with_neighbours

# A batch spanning at most this many months lets partition pruning skip most of a month-partitioned price table.
NARROW_BATCH_MONTHS = 12

_BAR_KEY = list(tables.BAR_KEY)


def stream_bulk_prices(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that loads bars from the exchanges' daily bulk files into the price table."""
    return inbox.start(
        inbox.read(store.spark, tables.PAYLOADS),
        store,
        "bulk_prices",
        partial(add_bulk_bars, store),
    )


def read_streamed_bulk_bars(store: Store) -> DataFrame:
    """Return the price table rows added by the bulk price stream."""
    streamed_keys = KeyedBatch(
        store.read(tables.BULK_BAR_VERSIONS).select(*_BAR_KEY), _BAR_KEY
    )
    return streamed_keys.narrow(store.read(tables.PRICES, "month")).drop("month")


def stream_clean_prices(
    store: Store, inbox: Inbox, settings: Settings = Settings()
) -> StreamingQuery:
    """Start a stream that updates the cleaned layer as staged bars arrive.

    Exchanges whose cleaned bars are missing, stale or built with different settings are rebuilt first. Previously
    streamed bars are replayed wherever that rebuild or any other job has overwritten them.
    """
    if (
        stale_exchanges := find_stale_exchanges(store, tables.CLEAN_PRICES, settings)
    ) != []:
        layers.clean_prices(store, stale_exchanges, settings)
    overwritten_exchanges = find_stale_exchanges(store, tables.CLEANING_BAR_VERSIONS)
    if overwritten_exchanges != [] and store.has(tables.CLEANING_BAR_VERSIONS):
        replay_df = Datasets(store, exchanges=overwritten_exchanges).narrowed(
            tables.CLEANING_BAR_VERSIONS
        )
        _repair_clean_prices(
            store,
            replay_df,
            store.read(tables.CLEANING_BAR_VERSIONS, "month"),
            settings,
        )
    staged_df = inbox.read(store.spark, tables.STAGED_PRICES)
    return inbox.start(
        staged_df,
        store,
        "clean_prices",
        partial(repair_cleaned_bars, store, settings=settings),
    )


def add_bulk_bars(store: Store, payloads: DataFrame) -> None:
    """Process a micro-batch of payloads. Append-only unless an earlier version supersedes a streamed bar."""
    batch = KeyedBatch(
        extract_bulk_bars(store, select_bulk_files(store, payloads)), _BAR_KEY
    )
    if batch.counts["rows"]:
        _partition_prices_if_needed(store, batch.rows)
        earliest_df = checkpoint_reliably(select_new_bulk_bars(store, batch))
        store.append(tables.BULK_BAR_VERSIONS, earliest_df.filter("is_new_version"))
        store.upsert(
            tables.PRICES,
            earliest_df.filter("differs"),
            keys=earliest_df.filter("differs AND is_stored"),
        )


def select_new_bulk_bars(store: Store, batch: KeyedBatch) -> DataFrame:
    """Return the earliest version of each batch bar not stored by another job. Reads only the batch's months."""
    bar_struct = f"struct({', '.join(tables.PRICES.columns)})"
    # The version struct starts with the arrival order, so min() selects the earliest version.
    version_exprs = (
        *_BAR_KEY,
        f"struct(arrival, entry_no, {bar_struct} AS bar) AS version",
        "NULL AS stored",
    )
    stored_exprs = (*_BAR_KEY, "NULL AS version", f"{bar_struct} AS stored")
    candidates_df = union_with_origin(
        arrived=batch.rows.selectExpr(*version_exprs),
        earlier=batch.narrow(store.read(tables.BULK_BAR_VERSIONS, "month")).selectExpr(
            *version_exprs
        ),
        table=batch.narrow(store.read(tables.PRICES, "month")).selectExpr(
            *stored_exprs
        ),
    )
    deduplicated_df = aggregate(
        candidates_df,
        _BAR_KEY,
        "min(version) AS winner",
        "min(version) FILTER (WHERE origin = 'earlier') AS streamed",
        "min(stored) AS stored",
    )
    return deduplicated_df.filter("streamed IS NOT NULL OR stored IS NULL").selectExpr(
        "winner.arrival",
        "winner.entry_no",
        "winner.bar.*",
        "winner IS DISTINCT FROM streamed AS is_new_version",
        "winner.bar IS DISTINCT FROM stored AS differs",
        "stored IS NOT NULL AS is_stored",
    )


def repair_cleaned_bars(
    store: Store, staged: DataFrame, settings: Settings = Settings()
) -> None:
    """Process a micro-batch of staged bars, upserting each new bar and the next bar, whose return depends on it."""
    history_df = store.read(tables.CLEANING_BAR_VERSIONS, "month")
    _repair_clean_prices(
        store,
        store.append(tables.CLEANING_BAR_VERSIONS, staged).rows,
        history_df,
        settings,
    )


def _repair_clean_prices(
    store: Store, incoming_df: DataFrame, history_df: DataFrame, settings: Settings
) -> None:
    _partition_prices_if_needed(store, incoming_df)
    bars_df = get_bars_with_neighbours(
        incoming_df, store.read(tables.PRICES, "month"), history_df
    )
    prev_touched_date, prev_valid_date = (
        f"max(IF({predicate}, date, NULL)) OVER ({ASSET_DATE_WINDOW} {PRECEDING_ROWS_FRAME})"
        for predicate in ("is_touched", cleaning.IS_VALID_BAR)
    )
    bars_df = checkpoint_reliably(
        bars_df.selectExpr(
            "*",
            f"is_touched OR {prev_touched_date} >= coalesce({prev_valid_date}, {prev_touched_date}) AS changes",
        )
    )
    updates_df = cleaning.with_daily_returns(
        cleaning.filter_valid_bars(bars_df), settings.screens
    ).filter("changes")
    updates_df = join_instruments(
        updates_df, store.read(tables.ASSETS), "exchange_code"
    )
    store.upsert(
        tables.CLEAN_PRICES, updates_df, keys=bars_df.filter("changes AND was_known")
    )
    store.vouch(
        tables.CLEANING_BAR_VERSIONS,
        compute_input_digests(store, tables.CLEANING_BAR_VERSIONS, settings),
    )


def _partition_prices_if_needed(store: Store, bars_df: DataFrame) -> None:
    """Partition the price table by month if it is still a plain seed file and this batch would benefit from pruning.

    This happens once. It is skipped for a backfill spanning years, which would scan most partitions anyway.
    """
    if any(folder.is_plain for folder in store.version(tables.PRICES).folders):
        if 0 < bars_df.selectExpr(MONTH_EXPR).distinct().count() <= NARROW_BATCH_MONTHS:
            store.compact(tables.PRICES)
