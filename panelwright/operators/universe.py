"""Build the instrument universe: select exchanges and convert their symbol lists into instruments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelwright import conventions
from panelwright.conventions import (
    CATALOGUE_EXCHANGES,
    UNKNOWN_COUNTRY,
    PSEUDO_EXCHANGES,
    UNLISTED_EXCHANGES,
    WORLD_REGION,
)
from panelwright.functions.frames import aggregate, filter_isin
from panelwright.functions.joins import broadcast_if_small
from panelwright.functions.text import literal, literals

LOWEST_TIER = 4

_IS_CATALOGUE = f"exchange_code IN ({literals(CATALOGUE_EXCHANGES)})"
# Instrument columns populated from the symbol lists.
_LISTED = """
    ticker exchange_code isin name asset_class vendor_type currency country_domicile is_active ticker_api
""".split()


def join_instruments(df: DataFrame, assets: DataFrame, *columns: str) -> DataFrame:
    """Inner join to ``assets`` on ``asset_id``, adding or replacing the given columns.

    The universe grows with the data, so the join has no broadcast hint. Apply it after per-instrument windows and
    aggregations, so that its input is smaller or already partitioned by instrument.
    """
    return df.drop(*columns).join(assets.selectExpr("asset_id", *columns), "asset_id")


def with_exchange(df: DataFrame, exchanges: DataFrame, *columns: str) -> DataFrame:
    """Add registry columns by ``exchange_code``; they are null for an unregistered exchange."""
    return df.join(
        broadcast_if_small(exchanges.selectExpr("exchange_code", *columns)),
        "exchange_code",
        "left",
    )


def with_factor_region(assets: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Add each instrument's factor ``region``, defaulting to the world region."""
    return with_exchange(assets, exchanges, "factor_region").selectExpr(
        "* EXCEPT (factor_region)",
        f"coalesce(factor_region, {literal(WORLD_REGION)}) AS region",
    )


def exclude_exchanges(df: DataFrame, exchange_codes: Sequence[str]) -> DataFrame:
    """Filter out rows from the given exchanges."""
    return df.filter(f"exchange_code NOT IN ({literals(exchange_codes)})")


def exclude_blacklisted(df: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Filter out rows from blacklisted exchanges. Rows from unregistered exchanges are kept."""
    return df.join(
        broadcast_if_small(exchanges.filter("is_blacklisted")),
        "exchange_code",
        "left_anti",
    )


def choose_exchanges(
    registry: DataFrame, codes: Sequence[str] | None = None, max_tier: int | None = None
) -> DataFrame:
    """Select exchanges by ``codes``, else by ``max_tier``, else all. Those without symbol lists are always excluded."""
    if codes is None and max_tier is not None:
        registry = registry.filter(f"coalesce(tier, {LOWEST_TIER}) <= {max_tier:d}")
    return exclude_exchanges(
        filter_isin(registry, "exchange_code", codes), UNLISTED_EXCHANGES
    )


def find_exchanges_with_active_list(symbols: DataFrame) -> DataFrame:
    """Return the exchanges with at least one readable page of active symbols."""
    return (
        symbols.filter("is_active AND is_readable")
        .selectExpr("exchange_code")
        .distinct()
    )


def infer_exchanges(symbols: DataFrame) -> DataFrame:
    """Infer a registry row for each exchange with an active list, using its most frequent country and currency."""
    is_pseudo = f"exchange_code IN ({literals(PSEUDO_EXCHANGES)})"
    country_mode, currency_mode = (
        f"mode(IF(ticker <> '', nullif({name}, ''), NULL), true)"
        for name in ("country_domicile", "currency")
    )
    return aggregate(
        symbols.filter("exchange_code IS NOT NULL"),
        ["exchange_code"],
        f"IF({is_pseudo}, '{UNKNOWN_COUNTRY}', coalesce({country_mode}, '{UNKNOWN_COUNTRY}')) AS country_iso2",
        f"IF({is_pseudo}, 'USD', {currency_mode}) AS default_currency",
        "count_if(ticker <> '') AS n_entries",
    ).join(find_exchanges_with_active_list(symbols), "exchange_code", "left_semi")


def classify_symbols(symbols: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Assign an asset class and canonical ID to each symbol list entry of the selected exchanges.

    An exchange whose active list failed to load is skipped entirely, because its active symbols cannot be
    distinguished from delisted ones. A delisted entry is dropped if its ticker has been reused.
    """
    covered_exchanges = find_exchanges_with_active_list(symbols).join(
        exchanges, "exchange_code", "left_semi"
    )
    entries = symbols.filter("ticker <> ''")
    active = entries.filter("is_active")
    active_tickers = active.selectExpr("exchange_code", "ticker").distinct()
    delisted = entries.filter(f"NOT is_active AND NOT {_IS_CATALOGUE}").join(
        active_tickers, active_tickers.columns, "left_anti"
    )
    classified = active.unionByName(delisted).join(
        covered_exchanges, "exchange_code", "left_semi"
    )
    classified = classified.selectExpr(
        "* EXCEPT (vendor_type)",
        """CASE exchange_code WHEN 'FOREX' THEN 'Currency' WHEN 'CC' THEN 'Crypto'
                WHEN 'INDX' THEN coalesce(vendor_type, 'Index') WHEN 'GBOND' THEN coalesce(vendor_type, 'Bond')
                ELSE vendor_type END AS vendor_type""",
    )
    asset_class = f"IF(exchange_code = 'INDX', 'index', {conventions.asset_class_expr('vendor_type')})"
    classified = classified.selectExpr("*", f"{asset_class} AS asset_class")
    return classified.selectExpr(
        "arrival",
        "entry_no",
        f"{conventions.asset_id_expr('exchange_code', 'ticker', 'asset_class')} AS asset_id",
        "ticker",
        "exchange_code",
        f"IF({_IS_CATALOGUE}, NULL, nullif(isin, '')) AS isin",
        "coalesce(name, '') AS name",
        "asset_class",
        "vendor_type",
        f"IF(exchange_code = 'CC', 'USD', coalesce(currency, IF({_IS_CATALOGUE}, 'USD', ''))) AS currency",
        f"IF({_IS_CATALOGUE}, NULL, nullif(country_domicile, '')) AS country_domicile",
        "is_active",
        "concat(ticker, '.', exchange_code) AS ticker_api",
    )


def merge_universe(assets: DataFrame, entries: DataFrame, as_of: date) -> DataFrame:
    """Upsert classified symbol list entries into the universe in arrival order.

    An instrument's first entry inserts it. Later entries update its status, name and ISIN, except on
    catalogue exchanges, which are insert-only. Nothing is deleted. ``outcome`` is new, updated or untouched,
    and ``is_listed`` indicates whether the instrument appears in ``entries``.
    """
    sort_key = "struct(arrival, entry_no)"
    changes = aggregate(
        entries,
        ["asset_id"],
        f"min_by(struct({', '.join(_LISTED)}), {sort_key}) AS created",
        f"max_by(struct(is_active, name), IF({_IS_CATALOGUE}, NULL, {sort_key})) AS refreshed",
        f"max_by(isin, IF(isin IS NULL, NULL, {sort_key})) AS latest_isin",
    )
    is_new = "ticker IS NULL"
    is_updated = "refreshed IS NOT NULL"
    as_of_literal = f"DATE '{as_of}'"
    exprs = {
        name: f"IF({is_new}, created.{name}, {name})" if name in _LISTED else name
        for name in assets.columns
    }
    exprs |= {
        name: f"IF({is_updated}, refreshed.{name}, {exprs[name]})"
        for name in ("is_active", "name")
    }
    exprs |= {
        "isin": "coalesce(latest_isin, isin)",
        "first_seen": f"IF({is_new}, {as_of_literal}, first_seen)",
        "last_seen": f"IF({is_new} OR {is_updated}, {as_of_literal}, last_seen)",
        "outcome": f"CASE WHEN {is_new} THEN 'new' WHEN {is_updated} THEN 'updated' ELSE 'untouched' END",
        "is_listed": "created IS NOT NULL",
    }
    return assets.join(changes, "asset_id", "full").selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def match_tickers(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Resolve ``exchange_code`` and ``ticker`` to an ``asset_id``, and drop rows with an unknown ticker.

    If a ticker exists in several asset classes, prefer the active instrument, then the smallest ``asset_id``.
    """
    join_keys = ["exchange_code", "ticker"]
    ticker_lookup = aggregate(
        assets,
        join_keys,
        "min_by(asset_id, struct(is_active IS NOT TRUE, asset_id)) AS asset_id",
    )
    return df.join(ticker_lookup, join_keys).drop("ticker")
