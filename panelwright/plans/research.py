"""Common read-only research queries, each returning its result rows and a short summary."""

from __future__ import annotations

from datetime import date

from panelwright import tables
from panelwright.functions.text import literal
from panelwright.operators import delisting_model, factors, panel
from panelwright.operators.universe import join_instruments
from panelwright.plans.datasets import Datasets
from panelwright.plans.report import Report, report_from_summary
from panelwright.session import checkpoint_reliably
from panelwright.store import Store


def price_history(store: Store, asset_id: str, start: date) -> Report:
    """Return one instrument's raw bars on or after ``start``, exactly as stored."""
    bars = store.read(tables.PRICES).filter(
        f"asset_id = {literal(asset_id)} AND date >= DATE '{start}'"
    )
    summary = bars.selectExpr(
        "count(*) AS n_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "max_by(close, date) AS latest_close",
    )
    return report_from_summary(
        "price_history",
        bars.selectExpr("date", *tables.PRICE_FIELDS, "volume"),
        summary,
    )


def corporate_action_history(store: Store, asset_id: str, start: date) -> Report:
    """Return all of one instrument's splits, and its dividends on or after ``start``."""
    asset_filter = f"asset_id = {literal(asset_id)}"
    splits = join_instruments(
        store.read(tables.SPLITS).filter(asset_filter),
        store.read(tables.ASSETS),
        "name",
    )
    dividends = store.read(tables.DIVIDENDS).filter(
        f"{asset_filter} AND date >= DATE '{start}'"
    )
    actions = splits.selectExpr(
        "'split' AS action", "date", "split_ratio", "name"
    ).unionByName(
        dividends.selectExpr("'dividend' AS action", "date", "value", "currency"),
        allowMissingColumns=True,
    )
    summary = dividends.selectExpr(
        "count(*) AS n_dividends", "avg(value) AS mean_dividend"
    )
    return report_from_summary("corporate_action_history", actions, summary)


def research_sample(store: Store, exchange: str, first_month: date) -> Report:
    """Return one exchange's usable panel rows with plausible returns, starting at ``first_month``."""
    sample = checkpoint_reliably(
        panel.select_research_sample(
            Datasets(store, exchanges=[exchange]).panel, exchange, first_month
        )
    )
    summary = sample.selectExpr(
        "count(DISTINCT asset_id) AS n_assets", "avg(return_local) AS mean_return"
    )
    return report_from_summary("research_sample", sample, summary)


def factors_wide(
    store: Store, model: str, region: str, frequency: str, start: date
) -> Report:
    """Pivot one model's market, size and value factors and its risk-free rate into columns."""
    pivoted = factors.pivot_model_factors(
        store.read(tables.FACTORS), model, region, frequency, start
    )
    summary = pivoted.selectExpr(
        "count(*) AS n_dates", "avg(mkt_rf) AS mean_market_return"
    )
    return report_from_summary("factors_wide", pivoted, summary)


def classify_delistings(
    store: Store, test_from: date = delisting_model.TEST_FROM
) -> Report:
    """Predict which delistings were firm failures, and report metrics on a held-out test set of later delistings."""
    data = Datasets(store)
    predictions = delisting_model.classify_delistings(data.bars, data.assets, test_from)
    return Report(
        "classify_delistings",
        predictions,
        delisting_model.compute_test_metrics(predictions),
    )
