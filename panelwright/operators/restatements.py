"""Bitemporal financial statements, tracked by reporting period and availability date.

The statement table keeps only the first version of each value. This module tracks every version from the date it
became available, so research can use restatements without look-ahead bias.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.asof import expand_intervals_to_months
from panelwright.functions.frames import aggregate
from panelwright.operators.point_in_time import (
    IS_REPORTED,
    SERIES_KEYS,
    available_date_expr,
)
from panelwright.settings import PublicationLags
from panelwright.sources.fundamentals import read_documents, statement_records
from panelwright.sources.records import filter_by_data_type

_ASSET_SERIES_KEYS = ("asset_id", *SERIES_KEYS)
# Sort key for versions of a report; the highest takes precedence. Stored rows have a null fetched_at and sort lowest.
_VERSION_ORDER = "fetched_at, arrival, -report_no, -entry_no"


def statement_observations(
    statements: DataFrame,
    payloads: DataFrame,
    lags: PublicationLags = PublicationLags(),
) -> DataFrame:
    """Union stored and landed values, setting ``usable_from`` to the later of the publication and fetch dates."""
    fetch_metadata = filter_by_data_type(payloads, "fundamentals").select(
        "arrival", "fetched_at", "vintage_id"
    )
    landed = (
        statement_records(read_documents(payloads))
        .filter("is_accepted")
        .join(fetch_metadata, "arrival")
    )
    observations = statements.filter(IS_REPORTED).unionByName(
        landed, allowMissingColumns=True
    )
    with_availability = observations.selectExpr(
        "*", f"greatest({available_date_expr(lags)}, date(fetched_at)) AS usable_from"
    )
    return with_availability.selectExpr(*tables.STATEMENT_OBSERVATIONS.columns)


def fundamentals_timeline(observations: DataFrame) -> DataFrame:
    """Build validity intervals (SCD Type 2) for the latest version of the latest report in each series.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. Observations are pre-aggregated by day before the
    shuffle, so a series' window partition has at most one row per day regardless of how often it was fetched.
    """
    latest_version_expr = f"max(struct(report_date, {_VERSION_ORDER}, value)) AS best"
    series_window = (
        f"OVER (PARTITION BY {', '.join(_ASSET_SERIES_KEYS)} ORDER BY valid_from)"
    )
    latest_per_day = aggregate(
        observations,
        [*_ASSET_SERIES_KEYS, "usable_from AS valid_from"],
        latest_version_expr,
    )
    effective = latest_per_day.selectExpr(
        "*", f"max(best) {series_window} AS shown"
    ).selectExpr("*", f"lag(shown) {series_window} AS before")
    changes = effective.filter(
        "before IS NULL OR shown.report_date <> before.report_date OR shown.value <> before.value"
    )
    return changes.selectExpr(
        *_ASSET_SERIES_KEYS,
        "valid_from",
        f"lead(valid_from) {series_window} AS valid_to",
        "shown.report_date",
        "shown.value",
        "shown.arrival",
        "shown.report_date <=> before.report_date AS is_restatement",
    )


def join_timeline_asof(months: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the timeline value for each instrument-month and series as of the first day of the month."""
    intervals = timeline.selectExpr(
        "* EXCEPT (valid_to)", "valid_to - 1 AS valid_to", "valid_from AS known_since"
    )
    return expand_intervals_to_months(
        intervals,
        months,
        "asset_id",
        [*SERIES_KEYS, "report_date", "known_since", "value", "is_restatement"],
    )


def get_statements_asof(observations: DataFrame, as_of: date) -> DataFrame:
    """Return the latest value available on ``as_of`` and the originally reported value for every report."""
    return aggregate(
        observations.filter(f"usable_from <= DATE '{as_of}'"),
        [*_ASSET_SERIES_KEYS, "report_date"],
        f"max_by(value, struct({_VERSION_ORDER})) AS value",
        f"max_by(value, struct(-unix_date(usable_from), {_VERSION_ORDER})) AS first_reported",
    )
