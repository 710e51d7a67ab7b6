"""Queries that transform raw bars into the cleaned layer and the monthly research panel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.operators import (
    cleaning,
    currency,
    factors,
    loadings,
    panel,
    portfolios,
    returns,
    risk,
)
from panelwright.plans import builds, layers, refresh, research
from panelwright.plans.datasets import Datasets
from panelwright.store import Store


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each exchange's calendar, flagging dates that have bars as trading days."""
    return layers.build_calendar(Store.branch(spark, data_dir)).rows


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bars with invalid prices and add daily returns and quality flags."""
    return layers.clean_prices(Store.branch(spark, data_dir)).rows


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each exchange's cleaned bars by flag: clean, extreme return or sentinel price."""
    return cleaning.count_return_flags(Datasets.at(spark, data_dir).clean_prices)


def clean_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing FX rates with daily log returns."""
    return layers.clean_fx(Store.branch(spark, data_dir)).rows


def routed_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each quoted currency's daily USD rate from the shortest path through that day's quotes."""
    return layers.route_usd_rates(Store.branch(spark, data_dir)).rows


def refresh_exchange(
    spark: SparkSession, data_dir: str, exchange: str = "US"
) -> DataFrame:
    """Rebuild only the given exchange with the staged bars and return the full cleaned price table."""
    store = Store.branch(spark, data_dir)
    layers.clean_prices(store)
    layers.refresh_exchange(store, exchange)
    return store.read(tables.CLEAN_PRICES)


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute local-currency return, median price, mean volume and trading days per instrument and month."""
    return Datasets.at(spark, data_dir).monthly_returns


def monthly_fx_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's monthly return against USD."""
    return currency.compute_monthly_fx_returns(Datasets.at(spark, data_dir).clean_fx)


def currency_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly local-currency returns to USD and EUR."""
    datasets = Datasets.at(spark, data_dir)
    local_returns_df = datasets.monthly_returns.selectExpr(
        "asset_id", "month", "currency", "return_local"
    )
    return currency.with_currency_returns(local_returns_df, datasets.clean_fx)


def liquidity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of no-trade days and the price impact per instrument and month."""
    return returns.liquidity_measures(Datasets.at(spark, data_dir).clean_prices)


def monthly_risk_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk-free rate used for the panel's excess returns, per region and month."""
    return factors.compute_monthly_risk_free(
        Datasets.at(spark, data_dir)[tables.FACTORS]
    )


def market_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's daily market and risk-free returns with rolling market statistics."""
    return Datasets.at(spark, data_dir).market_series


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily excess returns and their one-year rolling volatility."""
    daily_risk_df = Datasets.at(spark, data_dir).daily_risk
    return daily_risk_df.selectExpr(
        "asset_id", "date", "ret_excess", "n_daily", "sigma_i"
    )


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-day log returns and their five-year rolling correlation with the market."""
    daily_risk_df = Datasets.at(spark, data_dir).daily_risk
    return daily_risk_df.selectExpr("asset_id", "date", "r3_stock", "n_3day", "rho_im")


def monthly_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end rolling betas against the regional market, with shrinkage applied."""
    return Datasets.at(spark, data_dir).monthly_betas


def global_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute betas against the global market alongside the regional betas."""
    datasets = Datasets.at(spark, data_dir)
    return risk.global_betas(datasets.bars, datasets.regions, datasets.market_series)


def factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-factor model to each instrument's daily excess returns."""
    datasets = Datasets.at(spark, data_dir)
    return loadings.factor_loadings(
        datasets.daily_returns,
        datasets.regions,
        datasets[tables.FACTORS],
        datasets[tables.EXCHANGES],
    )


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the research panel: returns in three currencies, excess returns, betas, liquidity and flags."""
    return layers.build_panel(Store.branch(spark, data_dir)).rows


def research_sample(
    spark: SparkSession,
    data_dir: str,
    exchange: str = "US",
    first_month: date = date(2020, 1, 1),
) -> DataFrame:
    """Filter the panel to the standard sample: plausible returns on one exchange from ``first_month`` onward."""
    return research.research_sample(
        Store.open(spark, data_dir), exchange, first_month
    ).rows


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-performing instruments per exchange and month."""
    datasets = Datasets.at(spark, data_dir)
    return panel.top_performers(datasets.panel, datasets.assets)


def beta_sorted_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns of five equity portfolios sorted on the previous month's beta."""
    return portfolios.compute_beta_sorted_returns(Datasets.at(spark, data_dir).panel)


def asset_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, length and flag counts used to score each cleaned price history."""
    return Datasets.at(spark, data_dir).histories


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each price history on five data quality dimensions and compute a weighted total."""
    return layers.score_quality(Store.branch(spark, data_dir)).rows


def rebuild_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and audit, and return a summary per exchange."""
    return builds.rebuild_database(Store.branch(spark, data_dir)).rows


def refresh_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-of-day refresh and return the full panel with per-month additions and affected exchanges flagged."""
    return refresh.refresh_database(Store.branch(spark, data_dir)).rows
