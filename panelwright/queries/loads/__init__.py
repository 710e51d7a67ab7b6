"""Queries that ingest raw payloads into the store. Loads return the inserted rows unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.conventions import BENCHMARK_EXCHANGES
from panelwright.operators import universe, worklists
from panelwright.plans import histories, ingest, prices, series
from panelwright.plans import universe as universe_jobs
from panelwright.session import checkpoint_reliably
from panelwright.sources import factor_files, fundamentals, market_data
from panelwright.sources.records import filter_by_data_type
from panelwright.sources.symbols import SYMBOL_LIST_TYPES, read_symbol_lists
from panelwright.store import Store


def classify_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the instruments in the raw symbol lists, preferring active listings over delisted ones."""
    store = Store.open(spark, data_dir)
    symbols_df = checkpoint_reliably(read_symbol_lists(store.read(tables.PAYLOADS)))
    return universe.classify_symbols(
        symbols_df, universe.choose_exchanges(store.read(tables.EXCHANGES))
    )


def build_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the symbol lists into the universe and return every instrument with its merge outcome."""
    merged_df = universe_jobs.build_universe(Store.branch(spark, data_dir)).rows
    return merged_df.drop("venue", "delist_date", "delist_reason", "realized_return")


def bootstrap_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new store from the raw symbol lists alone and return its exchanges."""
    store = Store.branch(spark)
    store.append(
        tables.PAYLOADS,
        filter_by_data_type(
            Store.open(spark, data_dir).read(tables.PAYLOADS), *SYMBOL_LIST_TYPES
        ),
    )
    return universe_jobs.bootstrap_registry(store).rows


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending downloads per instrument and feed."""
    store = Store.open(spark, data_dir)
    return worklists.find_pending_downloads(
        *map(store.read, (tables.ASSETS, tables.LOAD_LOG, tables.EXCHANGES))
    )


def required_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currencies whose USD rates must be loaded."""
    return worklists.get_required_currencies(
        Store.open(spark, data_dir).read(tables.ASSETS)
    )


def payload_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw price, split and dividend payload a load status: ok, failed or empty."""
    return market_data.payload_load_log(
        Store.open(spark, data_dir).read(tables.PAYLOADS)
    )


def backfill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the price histories of all pending instruments."""
    return histories.backfill_prices(Store.branch(spark, data_dir)).rows.drop(
        "downloaded_at"
    )


def backfill_index_bond_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the price histories of indices and government bonds."""
    return histories.backfill_prices(
        Store.branch(spark, data_dir), BENCHMARK_EXCHANGES
    ).rows.drop("downloaded_at")


def merge_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged bars and return the full price table, with ``is_new`` flagging the inserted rows."""
    store = Store.branch(spark, data_dir)
    existing_df = store.read(tables.PRICES).selectExpr("*", "false AS is_new")
    inserted_df = prices.merge_staged_prices(store).rows.selectExpr(
        "*", "true AS is_new"
    )
    return existing_df.unionByName(inserted_df).drop("exchange_code")


def bulk_update_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each exchange's daily bulk price files."""
    return prices.bulk_update_prices(Store.branch(spark, data_dir)).rows.drop(
        "downloaded_at"
    )


def load_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the split histories of equities and ETFs that have price data."""
    return histories.load_splits(Store.branch(spark, data_dir)).rows


def load_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dividend histories of equities and ETFs that have price data."""
    return histories.load_dividends(Store.branch(spark, data_dir)).rows


def load_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize pending instruments' fundamentals documents into six tables and return the new load log rows."""
    load_log_df = histories.load_fundamentals(Store.branch(spark, data_dir)).rows
    return load_log_df.selectExpr(
        "arrival", "asset_id", "exchange_code", "status", "record_count"
    )


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptive and snapshot fields from each instrument's latest fundamentals document."""
    return fundamentals.parse_profiles(
        fundamentals.read_newest_documents(
            Store.open(spark, data_dir).read(tables.PAYLOADS)
        )
    )


def load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load balance sheets, income statements and cash flows in long format, keeping the first reported values."""
    return histories.load_document_section(
        Store.branch(spark, data_dir), fundamentals.STATEMENTS
    ).rows


def load_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's history of reported and estimated earnings."""
    documents_df = fundamentals.read_documents(
        Store.open(spark, data_dir).read(tables.PAYLOADS)
    )
    return fundamentals.read_section(fundamentals.EARNINGS, documents_df)


def load_shares_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's history of shares outstanding, preferring quarterly figures over annual ones."""
    documents_df = fundamentals.read_documents(
        Store.open(spark, data_dir).read(tables.PAYLOADS)
    )
    return fundamentals.read_section(fundamentals.SHARE_COUNTS, documents_df)


def load_insider_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each instrument's insider trades with those from its latest document."""
    return histories.load_document_section(
        Store.branch(spark, data_dir), fundamentals.INSIDER_TRADES
    ).rows


def load_etf_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each ETF's holdings with those from its latest document."""
    return histories.load_document_section(
        Store.branch(spark, data_dir), fundamentals.ETF_HOLDINGS
    ).rows


def load_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load USD rates, inverting the reverse pair where the direct one is missing."""
    return series.load_fx_rates(Store.branch(spark, data_dir)).rows


def parse_factor_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the main data block of each zipped factor file into long format."""
    return factor_files.read_factor_archives(
        Store.open(spark, data_dir).read(tables.PAYLOADS)
    )


def load_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load factor archives, q-factor files and the funding spread."""
    return series.load_factors(Store.branch(spark, data_dir)).rows


def load_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load macroeconomic indicators for all countries that have an exchange."""
    return series.load_macro(Store.branch(spark, data_dir)).rows


def load_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feeds and return the row count change per table."""
    return ingest.load_all_feeds(Store.branch(spark, data_dir)).rows


def migrate_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy CSV export into four tables."""
    return ingest.migrate_legacy_csv(Store.branch(spark, data_dir)).rows.selectExpr(
        "target",
        "asset_id",
        "date",
        "name",
        "is_active",
        "close",
        "adjusted_close",
        "volume",
        "split_ratio",
        "value",
    )


def purge_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete blacklisted exchanges' prices and log rows, and return deleted and remaining counts per exchange."""
    return universe_jobs.purge_exchanges(
        Store.branch(spark, data_dir), confirm=True
    ).rows
