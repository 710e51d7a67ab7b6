"""Entity resolution queries for listings, securities and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.operators import identity
from panelwright.plans import acceptance
from panelwright.plans import identity as identity_jobs
from panelwright.plans.datasets import Datasets
from panelwright.settings import IdentityCase
from panelwright.store import Store

MANUAL_LINKS = (("ILAQ:HPGFP:equity", "CHAQ:HPGFP:equity"),)
KNOWN_CASES = (
    IdentityCase("ticker_reuse", ("GBAQ:QWMVS:equity",)),
    IdentityCase("ticker_change", ("DEAQ:NLTYI:equity", "DEAQ:KAACZ:equity")),
    IdentityCase("share_classes", ("ISAQ:BTTLV:equity", "ISAQ:BTTLV-B:equity")),
    IdentityCase("cross_listing", ("ILAQ:HPGFP:equity", "CHAQ:HPGFP:equity")),
)


def listing_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each instrument's history into listing intervals at long gaps and ISIN or currency changes."""
    return identity_jobs.build_listings(Store.branch(spark, data_dir)).rows


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to a permanent security ID that is stable across ticker changes and differs on ticker reuse."""
    return identity_jobs.build_entities(Store.branch(spark, data_dir)).rows


def entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct links used to resolve listings into securities, with match method and confidence."""
    return identity.build_entity_links(Datasets.at(spark, data_dir).listing_matches)


def graded_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fuzzy name matches between successive listings, plus manual links, with confidence scores."""
    return identity_jobs.build_name_links(
        Store.branch(spark, data_dir), MANUAL_LINKS
    ).rows


def linked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge securities connected by high-confidence or manual links. Name matches never merge different ISINs."""
    return identity_jobs.link_entities(Store.branch(spark, data_dir), MANUAL_LINKS).rows


def identity_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that known ticker reuse, ticker change, share class and cross-listing cases resolve correctly."""
    return acceptance.check_identity_anchors(
        Store.branch(spark, data_dir), KNOWN_CASES, enforce=False
    ).rows


def primary_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each security's listings by home market, then by trading activity."""
    return Datasets.at(spark, data_dir).primary_listings.drop("n_listings")


def group_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each security to a permanent company ID, grouping share classes and redomiciled securities."""
    return identity_jobs.build_companies(Store.branch(spark, data_dir)).rows


def entity_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one daily return series per security, spanning ticker changes and deduplicating cross-listings."""
    datasets = Datasets.at(spark, data_dir)
    return identity.entity_returns(
        datasets.listings,
        datasets.primary_listings,
        datasets.daily_returns,
        datasets.converter,
    )


def identity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary counts for entity resolution, including violations of its two invariants."""
    datasets = Datasets.at(spark, data_dir)
    return identity.build_identity_report(
        datasets.listings, datasets.entities, datasets.companies
    )


def entity_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the security-level monthly panel: USD total return, start-of-month market cap and final return."""
    return identity_jobs.build_entity_panel(Store.branch(spark, data_dir)).rows


def company_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company-level monthly panel: size, return and book-to-market ratio across all share classes."""
    return identity_jobs.build_company_panel(Store.branch(spark, data_dir)).rows
