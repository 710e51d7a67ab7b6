"""Stateful streaming aggregation of daily bars into month-to-date returns and volumes.

Each instrument-month is one state row with a slot per day. Each slot keeps the version with the lowest ``arrival``, so
duplicates and delivery order do not affect the result, and a row never holds more than 31 bars. There is no watermark
because late bars must always be accepted. State is therefore kept on disk in RocksDB rather than on the heap, and each
micro-batch reads and writes only the state rows of the months it affects.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelwright import tables
from panelwright.conventions import MONTH_EXPR
from panelwright.functions.frames import aggregate
from panelwright.functions.keyed import KeyedBatch
from panelwright.operators.cleaning import IS_VALID_BAR
from panelwright.operators.universe import join_instruments
from panelwright.session import clone_session
from panelwright.store import Store
from panelwright.streaming.inbox import Inbox

# Changelog checkpointing uploads only each micro-batch's changes instead of the full state.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_monthly_returns(store: Store, inbox: Inbox) -> StreamingQuery:
    """Start a stream that updates month-to-date returns and volumes using only staged bars."""
    staged_df = inbox.read(
        clone_session(store.spark, ROCKSDB_STATE_STORE_CONF), tables.STAGED_PRICES
    )
    return inbox.start(
        aggregate_month_to_date(staged_df),
        store,
        "month_to_date",
        partial(store_months, store),
        mode="update",
    )


def aggregate_month_to_date(staged_df: DataFrame) -> DataFrame:
    """Aggregate each bar's earliest version by instrument and month, ignoring invalid bars. Supports batch and streaming."""
    version_expr = f"struct(arrival, date, IF({IS_VALID_BAR}, adjusted_close, NULL) AS price, volume) AS version"
    versions_df = staged_df.selectExpr(
        "asset_id", MONTH_EXPR, "dayofmonth(date) AS day", version_expr
    )
    daily_aggs = ", ".join(
        f"min(version) FILTER (WHERE day = {day})" for day in range(1, 32)
    )
    monthly_df = aggregate(
        versions_df, ["asset_id", "month"], f"array({daily_aggs}) AS slots"
    )
    monthly_df = monthly_df.selectExpr(
        "asset_id", "month", "filter(slots, bar -> bar.price IS NOT NULL) AS bars"
    )
    total_volume = (
        "reduce(bars.volume, 0D, (total, volume) -> total + coalesce(volume, 0))"
    )
    return monthly_df.selectExpr(
        "asset_id",
        "month",
        "array_min(bars.date) AS first_date",
        "array_max(bars.date) AS last_date",
        "size(bars) AS trading_days",
        "try_element_at(bars.price, -1) / get(bars.price, 0) - 1 AS return_local",
        f"try_divide({total_volume}, size(array_compact(bars.volume))) AS mean_volume",
    )


def store_months(store: Store, changed: DataFrame) -> None:
    """Upsert the changed months of known instruments, deleting any month left with no valid bars."""
    batch = KeyedBatch(changed, tables.MONTH_TO_DATE.key)
    traded_months_df = join_instruments(
        batch.rows.filter("trading_days > 0"), store.read(tables.ASSETS)
    )
    store.upsert(tables.MONTH_TO_DATE, traded_months_df, keys=batch)
