"""Jobs that load each instrument's full history: prices, splits, dividends and company documents.

Each job selects the eligible instruments not yet logged as done and tries their landed responses in
arrival order until one succeeds. Rows are written before attempts are logged, so a failure between the two steps
only causes reprocessing. To reload completed instruments from a later download, pass ``resume=False`` and set
``after_arrival`` to the arrival watermark at which that download began.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import (
    GOVERNMENT_BOND_EXCHANGE,
    INDEX_EXCHANGE,
    SHARE_CLASSES,
)
from panelwright.functions.frames import aggregate, union_all, filter_isin
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.functions.parsing import parse_as_type
from panelwright.operators.coverage import LOAD_STATUSES
from panelwright.operators.worklists import (
    filter_attempts_until_success,
    compute_load_status,
)
from panelwright.plans.report import Report
from panelwright.session import run_concurrently, checkpoint_reliably
from panelwright.settings import ACTION_RANGE, PRICE_RANGE, DateRange
from panelwright.sources import fundamentals, market_data
from panelwright.sources.json_text import BODY_DOCUMENT
from panelwright.sources.market_data import (
    DIVIDEND_FEED,
    PRICE_FEED,
    SPLIT_FEED,
    HistoryFeed,
)
from panelwright.sources.records import filter_by_data_type, explode_typed_entries
from panelwright.store import Store, Written

logger = logging.getLogger(__name__)


def backfill_prices(
    store: Store,
    exchanges: Sequence[str] | None = None,
    asset_classes: Sequence[str] | None = None,
    dates: DateRange = PRICE_RANGE,
    resume: bool = True,
    after_arrival: int | None = None,
) -> Report:
    """Load missing price histories. Explicitly listed exchanges are loaded even if blacklisted."""
    assets = filter_isin(store.read(tables.ASSETS), "asset_class", asset_classes)
    return _load_feed(
        _FeedRun(store, "prices", assets, exchanges, resume, after_arrival),
        PRICE_FEED,
        dates,
    )


def backfill_index_prices(store: Store, resume: bool = True) -> Report:
    """Load index price histories, which the blacklist excludes from the general backfill."""
    return backfill_prices(store, [INDEX_EXCHANGE], resume=resume)


def backfill_bond_prices(store: Store, resume: bool = True) -> Report:
    """Load government bond price histories, which the blacklist excludes from the general backfill."""
    return backfill_prices(store, [GOVERNMENT_BOND_EXCHANGE], resume=resume)


def load_splits(
    store: Store,
    exchanges: Sequence[str] | None = None,
    dates: DateRange = ACTION_RANGE,
    resume: bool = True,
    after_arrival: int | None = None,
) -> Report:
    """Load splits for equities and ETFs with loaded prices."""
    feed_run = _FeedRun(
        store, "splits", store.read(tables.ASSETS), exchanges, resume, after_arrival
    )
    return _load_feed(feed_run, SPLIT_FEED, dates)


def load_dividends(
    store: Store,
    exchanges: Sequence[str] | None = None,
    dates: DateRange = ACTION_RANGE,
    resume: bool = True,
    after_arrival: int | None = None,
) -> Report:
    """Load dividends for equities and ETFs with loaded prices. Distinct amounts on the same date are all kept."""
    feed_run = _FeedRun(
        store, "dividends", store.read(tables.ASSETS), exchanges, resume, after_arrival
    )
    return _load_feed(feed_run, DIVIDEND_FEED, dates)


def load_fundamentals(
    store: Store,
    exchanges: Sequence[str] | None = None,
    asset_classes: Sequence[str] = SHARE_CLASSES,
    resume: bool = True,
    after_arrival: int | None = None,
) -> Report:
    """Parse each pending instrument's company document into six tables. The report rows are the new log entries."""
    assets = store.read(tables.ASSETS)
    feed_run = _FeedRun(
        store, "fundamentals", assets, exchanges, resume, after_arrival, asset_classes
    )
    parsed = feed_run.responses.selectExpr(
        "* EXCEPT (body, archive)", f"{BODY_DOCUMENT} AS document"
    )
    classified = checkpoint_reliably(parsed).selectExpr(
        "*", "IF(document IS NULL, 'failed', 'ok') AS status"
    )
    documents = checkpoint_reliably(
        feed_run.first_good(classified).selectExpr("arrival", "asset_id", "document")
    )

    def load_section(section: fundamentals.DocumentSection) -> DataFrame:
        records = checkpoint_reliably(section.records(documents))
        _upsert_section(
            store, section, fundamentals.to_table_rows(section, records), documents
        )
        return records.selectExpr("arrival", "is_accepted")

    def load_profiles() -> DataFrame:
        store.upsert(tables.PROFILES, fundamentals.parse_profiles(documents))
        return documents.selectExpr("arrival", "true AS is_accepted")

    loaders = {
        section.table: partial(load_section, section)
        for section in fundamentals.SECTIONS
    }
    records = union_all(
        run_concurrently(
            store.spark, {**loaders, tables.PROFILES: load_profiles}
        ).values()
    )
    counts = aggregate(
        records,
        ["arrival"],
        "count_if(is_accepted) AS record_count",
        "count_if(NOT is_accepted) AS n_rejected",
    )
    log_result = feed_run.log(
        classified.drop("document").join(counts, "arrival", "left").fillna(0)
    )
    return Report("load_fundamentals", log_result.rows, log_result.counts)


def load_document_section(
    store: Store, section: fundamentals.DocumentSection
) -> Report:
    """Load one section's table from all landed company documents, ignoring the load log."""
    payloads = store.read(tables.PAYLOADS)
    reader = (
        fundamentals.read_documents
        if section.precedence
        else fundamentals.read_newest_documents
    )
    documents = reader(payloads)
    result = _upsert_section(
        store, section, fundamentals.read_section(section, documents), documents
    )
    return Report(f"load {section.table.name}", result.rows, result.counts)


class _FeedRun:
    """A single load of one feed: selects pending instruments and their landed responses, and logs attempts."""

    def __init__(
        self,
        store: Store,
        data_type: str,
        assets: DataFrame,
        exchanges: Sequence[str] | None,
        resume: bool,
        after_arrival: int | None,
        share_classes: Sequence[str] = SHARE_CLASSES,
    ) -> None:
        self.store = store
        blacklist = store.read(tables.EXCHANGES) if exchanges is None else None
        in_scope = filter_isin(assets, "exchange_code", exchanges)
        load_status = compute_load_status(
            in_scope, store.read(tables.LOAD_LOG), blacklist, [data_type], share_classes
        )
        is_skipped = "is_done" if resume else "false"
        self._due = CountedCheckpoint(
            load_status.selectExpr("asset_id", "exchange_code", "is_done"),
            skipped=f"count_if({is_skipped})",
        )
        if not self._due.counts["rows"]:
            logger.warning(
                "The universe has no instrument on %s that is due for %s.",
                exchanges or "any exchange",
                data_type,
            )

        pending = self._due.rows.filter(f"NOT {is_skipped}").drop("is_done")
        payloads = filter_by_data_type(store.read(tables.PAYLOADS), data_type)
        if after_arrival is not None:
            payloads = payloads.filter(f"arrival > {after_arrival:d}")
        payloads = payloads.selectExpr(
            "* EXCEPT (exchange_code, source_key)", "source_key AS asset_id"
        )
        self.responses = payloads.join(self._due.broadcast_if_few(pending), "asset_id")

    def first_good(self, classified: DataFrame) -> DataFrame:
        """Return the earliest ``ok`` response for each instrument."""
        earliest = aggregate(
            classified.filter("status = 'ok'"), ["asset_id"], "min(arrival) AS arrival"
        )
        return classified.join(
            self._due.broadcast_if_few(earliest.selectExpr("arrival")),
            "arrival",
            "left_semi",
        )

    def log(self, classified: DataFrame) -> Written:
        """Append a load log entry for each attempted response, timestamped with its fetch time."""
        attempts = filter_attempts_until_success(classified).selectExpr(
            "*",
            "IF(status = 'failed', 'The response is missing, broken or an error message.', NULL) AS error_message",
            "fetched_at AS completed_at",
        )
        metrics = {status: f"count_if(status = '{status}')" for status in LOAD_STATUSES}
        metrics["rejected_records"] = "coalesce(sum(n_rejected), 0)"
        result = self.store.append(
            tables.LOAD_LOG, attempts, keep=["arrival", "n_rejected"], tally=metrics
        )
        counts = {name: result.counts[name] for name in metrics}
        return Written(
            result.rows,
            {
                "attempts": result.counts["rows"],
                **counts,
                "skipped": self._due.counts["skipped"],
            },
        )


def _load_feed(feed_run: _FeedRun, feed: HistoryFeed, dates: DateRange) -> Report:
    """Insert the pending instruments' records and log the attempts. The report rows are the inserted records."""
    key_fields = [field for field in feed.fields if field.column in feed.table.key]
    classified = checkpoint_reliably(
        market_data.classify_responses(feed_run.responses, feed.fields)
    )
    metadata_columns = [
        "arrival",
        "asset_id",
        "exchange_code",
        "fetched_at AS downloaded_at",
    ]
    entries = explode_typed_entries(
        feed_run.first_good(classified), "entries", feed.fields, metadata_columns
    )
    valid_entries = entries.dropna(
        subset=[field.column for field in key_fields]
    ).filter(dates.covers("date"))
    inserted = feed_run.store.insert_new(
        feed.table, deduplicate_by_key(valid_entries, feed.table.key, ["entry_no"])
    )

    has_null_key = " OR ".join(
        f"{parse_as_type(f'entry.{field.column}', field.type)} IS NULL"
        for field in key_fields
    )
    rejected_count_expr = (
        f"array_size(filter(entries, entry -> {has_null_key})) AS n_rejected"
    )
    log_result = feed_run.log(
        classified.selectExpr("* EXCEPT (entries)", rejected_count_expr)
    )
    return Report(
        f"load {feed.data_type}",
        inserted.rows,
        {"added": inserted.counts["rows"], **log_result.counts},
    )


def _upsert_section(
    store: Store,
    section: fundamentals.DocumentSection,
    df: DataFrame,
    documents: DataFrame,
) -> Written:
    if section.precedence:
        return store.insert_new(section.table, df)
    return store.upsert(section.table, df, keys=documents.selectExpr("asset_id"))
