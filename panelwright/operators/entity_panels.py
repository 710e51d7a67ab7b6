"""Monthly panels by permanent security and by company. Reused tickers never merge firms, and no firm counts twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright import tables
from panelwright.conventions import MONTH_EXPR
from panelwright.functions.frames import aggregate
from panelwright.functions.numeric import weighted_mean
from panelwright.operators.currency import UsdConverter
from panelwright.operators.delisting import failure_return_expr, delisting_return_expr
from panelwright.operators.identity import GAP_DAYS, select_primary_bars
from panelwright.operators.point_in_time import BOOK_EQUITY, with_quarterly_items
from panelwright.settings import DelistingSettings, PublicationLags

_ASSET_MONTH = ["asset_id", "month"]


def compute_entity_monthly_returns(
    listings: DataFrame, total_returns: DataFrame, converter: UsdConverter
) -> DataFrame:
    """Compound each entity's daily USD total returns by month, using the price ratio across a listing change.

    Bars stay partitioned by instrument and are compounded per primary-listing period and month. Only these segments
    are shuffled by entity, then chained using their boundary FX rates and the returns between them.
    ``final_listing_id`` is set only in the entity's last month.
    """
    daily = total_returns.selectExpr(
        "asset_id", "date", "previous_date", "close", "return_pit"
    )
    bars = converter.with_instrument_rates(
        select_primary_bars(daily, listings), usd_rate="date"
    )
    segments = aggregate(
        bars.selectExpr("*", "(previous_date >= reign_start) IS TRUE AS is_inside"),
        ["asset_id", "entity_id", "listing_id", "reign_start", MONTH_EXPR],
        "count(*) AS n_bars",
        "count(usd_rate) = count(*) AS is_rated",
        "bool_and(is_inside) AS continues",
        *(
            f"min_by({name}, date) AS first_{name}"
            for name in ("close", "usd_rate", "return_pit")
        ),
        *(f"max_by({name}, date) AS last_{name}" for name in ("close", "usd_rate")),
        F.product(F.expr("IF(is_inside, 1 + return_pit, 1)")).alias("inner_growth"),
    )
    entity_window = "OVER (PARTITION BY entity_id ORDER BY month, reign_start)"
    with_previous = segments.selectExpr(
        "*",
        f"lag(struct(listing_id, last_close, last_usd_rate)) {entity_window} AS before",
        f"lead(month) {entity_window} IS NULL AS is_final",
    )
    boundary_growth = """CASE WHEN continues OR before IS NULL THEN 1
        WHEN listing_id = before.listing_id THEN 1 + first_return_pit ELSE first_close / before.last_close END"""
    fx_growth = "try_divide(last_usd_rate, IF(before IS NULL, first_usd_rate, before.last_usd_rate))"
    with_growth = with_previous.selectExpr(
        "*",
        "n_bars > 1 OR before IS NOT NULL AS has_return",
        f"IF(has_return AND is_rated, inner_growth * {boundary_growth} * {fx_growth}, NULL) AS growth",
    )
    monthly = aggregate(
        with_growth,
        ["entity_id", "month"],
        "min_by(listing_id, reign_start) AS listing_id",
        "min_by(asset_id, reign_start) AS asset_id",
        "max(IF(is_final, listing_id, NULL)) AS final_listing_id",
        "sum(n_bars) AS n_bars",
        "count(growth) = count_if(has_return) AS is_complete",
        F.product("growth").alias("growth"),
    )
    return monthly.selectExpr(
        "* EXCEPT (is_complete, growth)",
        "IF(is_complete, growth - 1, NULL) AS return_usd",
    )


def entity_panel(
    monthly_returns: DataFrame,
    listings: DataFrame,
    companies: DataFrame,
    market_caps: DataFrame,
    assets: DataFrame,
    settings: DelistingSettings = DelistingSettings(),
) -> DataFrame:
    """Add the company, opening market cap and delisting return to :func:`compute_entity_monthly_returns` output.

    A market cap is used only if its price and share count both postdate the ticker's previous owner. A firm whose
    ticker was reassigned to another entity after a long gap has no delisting record and is assumed to have failed.
    """
    window = "OVER (PARTITION BY asset_id ORDER BY start_date)"
    ticker_history = listings.selectExpr(
        "*",
        f"IF(lag(entity_id) {window} <> entity_id, lag(end_date) {window}, NULL) AS handed_over",
        f"lead(struct(entity_id, start_date)) {window} AS successor",
    ).selectExpr(
        "listing_id",
        "asset_id",
        "entity_id",
        "end_date",
        "successor",
        f"max(handed_over) {window} AS since",
    )
    presumed_failed = f"successor.entity_id <> entity_id AND datediff(successor.start_date, end_date) > {GAP_DAYS:d}"
    delisting_returns = ticker_history.join(assets, "asset_id").selectExpr(
        "listing_id AS final_listing_id",
        f"""CASE WHEN successor IS NULL AND delist_date IS NOT NULL THEN {delisting_return_expr(settings)}
                 WHEN {presumed_failed} THEN {failure_return_expr(settings)} END AS delisting_return""",
        "entity_id",
    )
    opening_caps = market_caps.selectExpr(
        *_ASSET_MONTH, "mktcap_beg", "least(price_date, shares_date) AS valued_from"
    )
    joined = (
        monthly_returns.join(
            companies.selectExpr("entity_id", "company_id"), "entity_id", "left"
        )
        .join(delisting_returns, ["entity_id", "final_listing_id"], "left")
        .join(ticker_history.selectExpr("listing_id", "since"), "listing_id")
        .join(opening_caps, _ASSET_MONTH, "left")
    )
    valid_market_cap = "IF(valued_from <= since, NULL, mktcap_beg) AS mktcap_beg"
    return joined.selectExpr("* EXCEPT (mktcap_beg)", valid_market_cap).selectExpr(
        *tables.ENTITY_PANEL.columns
    )


def aggregate_company_panel(
    entities: DataFrame,
    market_caps: DataFrame,
    statements: DataFrame,
    lags: PublicationLags = PublicationLags(),
) -> DataFrame:
    """Aggregate the entity panel by company. Share classes duplicate financials, so use only the largest class's."""
    market_cap_order = "struct(mktcap_beg IS NULL, -mktcap_beg, entity_id)"
    companies = aggregate(
        entities,
        ["company_id", "month"],
        "count(*) AS n_entities",
        "count(mktcap_beg) AS n_valued",
        f"min_by(struct(entity_id AS lead_entity_id, asset_id), {market_cap_order}) AS largest",
        "sum(mktcap_beg) AS total_value",
        f"{weighted_mean('return_usd', 'mktcap_beg', 'return_usd IS NOT NULL')} AS return_usd",
    ).selectExpr(
        "* EXCEPT (largest, total_value)", "largest.*", "total_value AS mktcap_beg"
    )
    usd_rates = market_caps.selectExpr(
        *_ASSET_MONTH, "try_divide(mktcap_beg, mktcap_local) AS usd_rate"
    )
    joined = with_quarterly_items(companies, statements, lags, book=BOOK_EQUITY).join(
        usd_rates, _ASSET_MONTH, "left"
    )
    return joined.selectExpr(
        "*",
        "IF(n_valued > 0, book * usd_rate, NULL) AS book_equity_usd",
        "try_divide(book_equity_usd, mktcap_beg) AS book_to_market",
    ).selectExpr(*tables.COMPANY_PANEL.columns)
