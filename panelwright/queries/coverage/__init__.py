"""Queries for lookups, coverage statistics and the return distribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.operators import coverage, distribution, panel, quality
from panelwright.plans import audits, layers, research
from panelwright.plans.datasets import Datasets
from panelwright.store import Store

FEATURED_ASSET = "US:ZQXA:equity"
RECENT = date(2020, 1, 1)


def database_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table."""
    return audits.database_status(Store.branch(spark, data_dir)).rows


def price_history(
    spark: SparkSession,
    data_dir: str,
    asset_id: str = FEATURED_ASSET,
    start: date = RECENT,
) -> DataFrame:
    """Return one instrument's raw bars on or after ``start``."""
    return research.price_history(Store.open(spark, data_dir), asset_id, start).rows


def corporate_action_history(
    spark: SparkSession,
    data_dir: str,
    asset_id: str = FEATURED_ASSET,
    start: date = RECENT,
) -> DataFrame:
    """Return all of one instrument's splits, and its dividends on or after ``start``."""
    return research.corporate_action_history(
        Store.open(spark, data_dir), asset_id, start
    ).rows


def factors_wide(
    spark: SparkSession,
    data_dir: str,
    model: str = "FF3",
    region: str = "US",
    frequency: str = "daily",
    start: date = RECENT,
) -> DataFrame:
    """Pivot one factor model to one column per factor."""
    return research.factors_wide(
        Store.open(spark, data_dir), model, region, frequency, start
    ).rows


def universe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active and inactive instruments: overall, by asset class and for the largest exchanges."""
    return coverage.universe_summary(Datasets.at(spark, data_dir).assets)


def survivorship_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and delisted equities, ETFs and funds."""
    return coverage.survivorship_mix(Datasets.at(spark, data_dir).assets)


def currency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 quote currencies by instrument count."""
    return coverage.currency_ranking(Datasets.at(spark, data_dir).assets)


def load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load attempt counts and success rates per feed."""
    return coverage.load_coverage(Datasets.at(spark, data_dir)[tables.LOAD_LOG])


def fx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of stored rates per currency, and the currencies in use that have no rates."""
    data = Datasets.at(spark, data_dir)
    return coverage.fx_coverage(data[tables.FX], data.assets)


def factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of factor values per region, model and frequency."""
    return coverage.factor_coverage(Datasets.at(spark, data_dir)[tables.FACTORS])


def exchange_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 exchanges by bar count."""
    data = Datasets.at(spark, data_dir)
    return coverage.exchange_ranking(data.prices, data.assets, data[tables.EXCHANGES])


def universe_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instruments with prices by year and world region."""
    data = Datasets.at(spark, data_dir)
    return coverage.universe_growth(data.prices, data.assets, data[tables.EXCHANGES])


def exit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instruments by the year in which their price history ends."""
    return coverage.exit_years(Datasets.at(spark, data_dir).prices)


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and medians of price history length."""
    return coverage.history_depth(Datasets.at(spark, data_dir).prices)


def approx_instrument_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct instrument counts per exchange and year, with subtotals and a grand total."""
    return coverage.estimate_instrument_counts(Datasets.at(spark, data_dir).prices)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the panel's size, date range, means and missing values, per exchange and overall."""
    return panel.profile_panel(Datasets.at(spark, data_dir).panel)


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of each quality score over all instruments."""
    return quality.summarise_quality_scores(Datasets.at(spark, data_dir).quality_scores)


def monthly_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel's instruments by month and flag the peak."""
    return coverage.monthly_breadth(Datasets.at(spark, data_dir).panel_returns)


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first four moments of the plausible monthly returns."""
    return distribution.return_moments(Datasets.at(spark, data_dir).panel_returns)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram of the plausible monthly returns, with a fitted normal density."""
    return distribution.return_histogram(Datasets.at(spark, data_dir).panel_returns)


def return_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q plot points: exact order statistics of the plausible monthly returns against normal quantiles."""
    return distribution.compute_return_qq(Datasets.at(spark, data_dir).panel_returns)


def return_tail_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each monthly return with its month's 1st and 99th percentiles and the tail it falls in, if any."""
    return distribution.flag_tail_returns(Datasets.at(spark, data_dir).panel_returns)


def winsor_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each month's return statistics change when the tails are winsorised or trimmed."""
    return distribution.winsor_sensitivity(
        layers.flag_return_tails(Store.branch(spark, data_dir)).rows
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail and central quantiles of the daily returns, per exchange and overall."""
    return distribution.estimate_return_quantiles(
        Datasets.at(spark, data_dir).clean_prices
    )
