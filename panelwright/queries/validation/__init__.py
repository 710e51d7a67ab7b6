"""Queries for audits, data quality gates and provenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.operators import (
    audit,
    calendars,
    comovement,
    currency,
    gates,
    provenance,
    screens,
)
from panelwright.plans import acceptance, audits, comparison, ingest
from panelwright.plans import vintage as vintage_jobs
from panelwright.plans.datasets import Datasets
from panelwright.queries.coverage import FEATURED_ASSET
from panelwright.settings import Anchors
from panelwright.store import Store

KNOWN_EVENTS = Anchors(
    split_asset=FEATURED_ASSET, split_date=date(2024, 8, 12), split_factor=4.0
)


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit prices, corporate actions and FX coverage, and return the metrics with the overall result."""
    return audits.audit_store(Store.branch(spark, data_dir)).rows


def raw_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw bars: counts, date range and data quality issues."""
    datasets = Datasets.at(spark, data_dir)
    return audit.profile_raw_prices(datasets.prices, datasets.assets)


def corporate_action_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, instruments and placeholder values in the split and dividend tables."""
    datasets = Datasets.at(spark, data_dir)
    return audit.profile_corporate_actions(
        datasets[tables.SPLITS], datasets[tables.DIVIDENDS], datasets.assets
    )


def missing_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies in use that have no FX rate, with the number of instruments affected."""
    datasets = Datasets.at(spark, data_dir)
    return audit.find_missing_fx(datasets.assets, datasets[tables.FX])


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store for duplicate keys, orphan rows, missing months and missing closes."""
    return acceptance.integrity_checks(Datasets.at(spark, data_dir))


def coverage_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each instrument's completeness against its exchange's official calendar."""
    datasets = Datasets.at(spark, data_dir)
    return gates.coverage_gates(
        datasets.bars, datasets.assets, datasets[tables.EXCHANGES]
    )


def breadth_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each exchange for sparse months, gaps and sentinel prices."""
    datasets = Datasets.at(spark, data_dir)
    return gates.breadth_gates(datasets.bars, datasets.assets, datasets.calendar)


def calendar_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where the inferred trading calendar differs from the official one."""
    datasets = Datasets.at(spark, data_dir)
    return calendars.calendar_crosscheck(
        datasets.prices, datasets.assets, datasets[tables.EXCHANGES]
    )


def fx_triangulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cross rate with the rate implied by its USD legs."""
    return currency.fx_triangulation(Datasets.at(spark, data_dir).clean_fx)


def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rebuilt and published market returns at several leads and lags to detect misdated factors."""
    return Datasets.at(spark, data_dir).market_lead_lag


def anchor_checks(
    spark: SparkSession, data_dir: str, anchors: Anchors = KNOWN_EVENTS
) -> DataFrame:
    """Check that known events occur on the expected dates and that rebuilt and published market returns correlate."""
    datasets = Datasets.at(spark, data_dir)
    return gates.check_anchor_events(
        datasets.total_returns,
        datasets[tables.FACTORS],
        datasets.market_lead_lag,
        anchors,
    )


def benchmark_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored returns against the independent legacy extract."""
    return acceptance.extract_crosscheck(Datasets.at(spark, data_dir))


def benchmark_suite(
    spark: SparkSession, data_dir: str, anchors: Anchors = KNOWN_EVENTS
) -> DataFrame:
    """Run all quality gates and return the results, even if some gates fail."""
    return acceptance.benchmark_suite(
        Store.branch(spark, data_dir), anchors, enforce=False
    ).rows


def payload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash, size and download vintage of each raw payload."""
    return ingest.record_manifest(Store.branch(spark, data_dir)).rows


def vintage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current payload per instrument and feed as of each download vintage."""
    return provenance.build_vintage_snapshot(
        Datasets.at(spark, data_dir)[tables.PAYLOADS]
    )


def vendor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that the vendor has since revised."""
    datasets = Datasets.at(spark, data_dir)
    return provenance.find_vendor_revisions(
        datasets.prices, datasets[tables.STAGED_PRICES]
    )


def cleaned_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum of each exchange's cleaned bars, used to verify that two builds are identical."""
    return provenance.compute_fingerprints(Datasets.at(spark, data_dir).clean_prices)


def diff_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned bars that the staged vendor revisions would insert, delete or update."""
    return comparison.preview_revisions(Store.branch(spark, data_dir)).rows


def cleaning_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw bars that are dropped or have no usable return, attributing each to a single cleaning rule."""
    return acceptance.build_cleaning_ledger(Store.branch(spark, data_dir)).rows


def build_from_vintage(
    spark: SparkSession, data_dir: str, vintage: str = "v002"
) -> DataFrame:
    """Build cleaned bars from one vintage's payload snapshot, with lineage from each bar to its source payload."""
    return vintage_jobs.build_from_vintage(Store.branch(spark, data_dir), vintage).rows


def acceptance_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed values and pass/fail status for the signal, delisting bias, split and survivorship checks."""
    return acceptance.acceptance_evidence(Store.branch(spark, data_dir)).rows


def cross_region_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily equity returns across regions, on the same day and at a one-day lead and lag."""
    equity_datasets = Datasets.at(spark, data_dir).among("asset_class = 'equity'")
    screened_df = screens.with_screen_flags(
        equity_datasets.clean_prices, equity_datasets[tables.EXCHANGES]
    )
    return comovement.compute_cross_region_correlations(
        comovement.compute_region_returns(
            screened_df, equity_datasets[tables.EXCHANGES]
        )
    )
