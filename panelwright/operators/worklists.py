"""Track pending loads so that an interrupted ingestion run can resume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwright.conventions import (
    CORE_CURRENCIES,
    CURRENCY_EXCHANGES,
    SHARE_CLASSES,
    major_currency,
)
from panelwright.functions.frames import aggregate, create_single_row_df
from panelwright.functions.joins import with_salted_aggregate
from panelwright.functions.text import literals
from panelwright.operators.universe import exclude_exchanges, with_exchange

FEEDS = ("prices", "splits", "dividends", "fundamentals")


def compute_load_status(
    assets: DataFrame,
    load_log: DataFrame,
    registry: DataFrame | None = None,
    feeds: Sequence[str] = FEEDS,
    share_classes: Sequence[str] = SHARE_CLASSES,
) -> DataFrame:
    """Return one row per instrument and eligible feed, with its ``attempts`` count and ``is_done`` flag.

    All instruments except currency pairs are eligible for prices. Shares are eligible for fundamentals, and for
    corporate actions once their prices are loaded. If ``registry`` is given, its blacklist applies to every feed
    except fundamentals. A feed is done after one logged success, regardless of later attempts.
    """
    load_history = aggregate(
        load_log,
        ["asset_id"],
        *(f"count_if(data_type = '{feed}') AS {feed}_attempts" for feed in feeds),
        *(
            f"bool_or(data_type = '{feed}' AND status = 'ok') AS {feed}_done"
            for feed in sorted({*feeds, "prices"})
        ),
    )
    instruments = exclude_exchanges(assets, CURRENCY_EXCHANGES)
    is_allowed = "true"
    if registry is not None:
        instruments = with_exchange(instruments, registry, "is_blacklisted")
        is_allowed = "is_blacklisted IS NOT TRUE"
    is_share = f"asset_class IN ({literals(share_classes)})"
    needs_actions = f"{is_share} AND prices_done AND {is_allowed}"
    eligibility = {
        "prices": is_allowed,
        "splits": needs_actions,
        "dividends": needs_actions,
        "fundamentals": is_share,
    }
    stack_args = ", ".join(
        f"'{feed}', {eligibility[feed]}, {feed}_done IS TRUE, coalesce({feed}_attempts, 0)"
        for feed in feeds
    )
    per_feed = instruments.join(load_history, "asset_id", "left").selectExpr(
        "asset_id",
        "exchange_code",
        "ticker_api",
        f"stack({len(feeds)}, {stack_args}) AS (data_type, is_due, is_done, attempts)",
    )
    return per_feed.filter("is_due").drop("is_due")


def find_pending_downloads(
    assets: DataFrame, load_log: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the downloader's work list: each instrument's eligible feeds that have not loaded successfully."""
    pending = compute_load_status(assets, load_log, registry).filter("NOT is_done")
    return pending.selectExpr(
        "asset_id", "data_type", "exchange_code", "ticker_api", "attempts"
    )


def filter_attempts_until_success(responses: DataFrame) -> DataFrame:
    """Keep each instrument's responses up to and including the first to arrive with status ``ok``."""
    first_ok_expr = "min(IF(status = 'ok', arrival, NULL))"
    with_first_ok = with_salted_aggregate(
        responses, ["asset_id"], "first_ok", first_ok_expr, "min", spread_by="arrival"
    )
    return with_first_ok.filter("first_ok IS NULL OR arrival <= first_ok").drop(
        "first_ok"
    )


def get_currencies_in_use(assets: DataFrame) -> DataFrame:
    """Return the currencies that need a USD exchange rate, with the instrument count for each."""
    non_usd_assets = assets.filter("currency NOT IN ('', 'USD')")
    return aggregate(
        non_usd_assets,
        [f"{major_currency('currency')} AS currency"],
        "count(*) AS n_assets",
    )


def get_required_currencies(
    assets: DataFrame, core_currencies: Sequence[str] = CORE_CURRENCIES
) -> DataFrame:
    """Return the currencies in use plus the core currencies, which are always required."""
    core_df = create_single_row_df(
        assets.sparkSession,
        f"explode(array({literals(core_currencies)})) AS currency",
        "true AS is_core",
        "0L AS n_assets",
    )
    combined = (
        get_currencies_in_use(assets)
        .selectExpr("*", "false AS is_core")
        .unionByName(core_df)
    )
    return aggregate(
        combined,
        ["currency"],
        "bool_or(is_core) AS is_core",
        "sum(n_assets) AS n_assets",
    )
