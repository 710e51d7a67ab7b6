"""Screens, total returns, delistings, market caps and factor portfolios without look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.operators import (
    currency,
    delisting,
    factors,
    point_in_time,
    portfolios,
    restatements,
    screens,
    total_return,
)
from panelwright.operators.universe import with_factor_region
from panelwright.plans import builds, layers, research, statements
from panelwright.plans.datasets import Datasets
from panelwright.session import checkpoint_reliably
from panelwright.sources.market_data import read_index_membership_periods
from panelwright.store import Store


def static_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify common equity by vendor type and keywords in the instrument name."""
    datasets = Datasets.at(spark, data_dir)
    return screens.apply_static_screens(datasets.assets, datasets[tables.EXCHANGES])


def dynamic_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned bar with its screen flags."""
    return layers.screen_bars(Store.branch(spark, data_dir)).rows


def screen_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged bars per screen and exchange."""
    datasets = Datasets.at(spark, data_dir)
    return screens.count_screen_flags(
        screens.with_screen_flags(datasets.clean_prices, datasets[tables.EXCHANGES])
    )


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily total returns and the total return index from unadjusted closes, splits and dividends."""
    return layers.build_total_returns(Store.branch(spark, data_dir)).rows


def reconcile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each instrument's rebuilt returns against the vendor's adjusted prices."""
    return layers.reconcile_returns(Store.branch(spark, data_dir)).rows


def diagnose_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify splits as confirmed, missed or misdated using vendor prices, with their actual date and ratio."""
    return layers.diagnose_splits(Store.branch(spark, data_dir)).rows


def flag_spinoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all total returns, flagging those on an announced spin-off or rights issue date as less reliable."""
    datasets = Datasets.at(spark, data_dir)
    return total_return.flag_spinoffs(
        datasets.total_returns, datasets[tables.ACTION_NOTICES]
    )


def spinoff_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect returns likely distorted by a spin-off or rights issue, with a reason and confidence."""
    datasets = Datasets.at(spark, data_dir)
    return total_return.detect_spinoff_distortions(
        datasets.total_returns, datasets[tables.ACTION_NOTICES]
    )


def usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cleaned close to USD using the FX rate as of that date."""
    datasets = Datasets.at(spark, data_dir)
    usd_prices_df = currency.with_usd_prices(datasets.bars, datasets.converter)
    return usd_prices_df.selectExpr(
        "asset_id", "date", "usd_rate", "close_usd", "dollar_volume"
    )


def compound_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly total returns, converted at the FX rates on their exact start and end dates."""
    datasets = Datasets.at(spark, data_dir)
    return total_return.with_euro_returns(
        datasets.converted_months, datasets.converter
    ).selectExpr(
        "asset_id",
        "month",
        "start_date",
        "end_date",
        "return_pit",
        "return_usd",
        "return_eur",
    )


def delisting_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delisted instrument's final return, imputing missing values for failed firms."""
    return layers.build_delisting_returns(Store.branch(spark, data_dir)).rows


def delisting_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the upward bias in mean returns from omitting delisting returns, per size decile."""
    datasets = Datasets.at(spark, data_dir)
    monthly_df = checkpoint_reliably(
        datasets.equity_months.selectExpr(
            "asset_id", "month", "return_pit", "mktcap_beg"
        )
    )
    return delisting.delisting_bias(
        monthly_df, delisting.delisting_returns(datasets.assets, monthly_df)
    )


def delisting_reason_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each delisting's failure probability with a model trained on the final prices of earlier delistings."""
    return research.classify_delistings(Store.open(spark, data_dir)).rows


def backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the leading placeholder zeros and first reliable date of each statement series."""
    return point_in_time.backfill_runs(Datasets.at(spark, data_dir)[tables.STATEMENTS])


def fundamentals_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each instrument-month to the latest statement values published as of the start of the month."""
    datasets = Datasets.at(spark, data_dir)
    return point_in_time.join_fundamentals_asof(
        datasets.monthly_returns, datasets[tables.STATEMENTS]
    )


def fundamentals_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals for each statement series, with restatements effective from their fetch date."""
    return statements.build_fundamentals_timeline(Store.branch(spark, data_dir)).rows


def fundamentals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each instrument-month to its latest statement values, using only restatements known by its first day."""
    datasets = Datasets.at(spark, data_dir)
    return restatements.join_timeline_asof(
        datasets.monthly_returns, datasets.statement_timeline
    )


def align_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each instrument-month to its same-month factor values and those published by the start of the month."""
    datasets = Datasets.at(spark, data_dir)
    monthly_df = with_factor_region(
        datasets.monthly_returns, datasets[tables.EXCHANGES]
    )
    return factors.align_factors(monthly_df, datasets[tables.FACTORS]).selectExpr(
        "asset_id",
        "month",
        "factor_name",
        "region",
        "same_month_value",
        "known_month",
        "known_value",
    )


def index_membership_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return index constituents as of the start of each month."""
    datasets = Datasets.at(spark, data_dir)
    return point_in_time.index_membership_asof(
        datasets.monthly_returns,
        read_index_membership_periods(datasets[tables.PAYLOADS]),
    )


def market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's market cap at the start of each month."""
    market_caps_df = Datasets.at(spark, data_dir).market_caps
    return market_caps_df.selectExpr(
        "asset_id", "month", "price_date", "shares", "mktcap_local", "mktcap_beg"
    )


def value_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly market return, weighted by start-of-month market cap."""
    return portfolios.value_weighted_returns(Datasets.at(spark, data_dir).equity_months)


def factor_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the market, size and value factors from 2x3 sorts and compare them with the published factors."""
    datasets = Datasets.at(spark, data_dir)
    return portfolios.compute_factor_replication(
        datasets.equity_months, datasets[tables.STATEMENTS], datasets[tables.FACTORS]
    )


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly long-short returns of five published signals, per region."""
    datasets = Datasets.at(spark, data_dir)
    return portfolios.compute_signal_returns(
        datasets.equity_months, datasets[tables.STATEMENTS]
    )


def signal_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each signal's premium per region and how closely it tracks the corresponding published factor."""
    return portfolios.evaluate_signal_replication(
        signal_returns(spark, data_dir), Datasets.at(spark, data_dir)[tables.FACTORS]
    )


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the common equity panel with total and delisting returns, lagged size, betas and factors."""
    return builds.build_point_in_time_panel(Store.branch(spark, data_dir)).rows
