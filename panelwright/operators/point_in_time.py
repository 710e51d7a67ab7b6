"""Point-in-time joins that use only the data published by the start of each month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import (
    ASSET_MONTH_WINDOW,
    PRECEDING_ROWS_FRAME,
    MONTH_EXPR,
    units_per_major,
)
from panelwright.functions.asof import asof_join, expand_intervals_to_months
from panelwright.functions.frames import aggregate
from panelwright.functions.text import literal
from panelwright.operators.factors import align_factors
from panelwright.operators.total_return import parse_split_factors
from panelwright.operators.universe import with_factor_region
from panelwright.settings import PublicationLags

SERIES_KEYS = ("period_type", "statement_type", "line_item")
IS_REPORTED = "value IS NOT NULL AND period_type IN ('quarterly', 'yearly')"
SHARES_OUTSTANDING = ("Balance_Sheet", "sharesOutstanding")
BOOK_EQUITY = ("Balance_Sheet", "bookEquity")
TOTAL_ASSETS = ("Balance_Sheet", "totalAssets")
NET_INCOME = ("Income_Statement", "netIncome")

_ASSET_MONTH = ["asset_id", "month"]


def available_date_expr(lags: PublicationLags) -> str:
    """Return SQL for a value's availability date: the report date plus the publication lag, or the filing date if later."""
    lag_months = f"IF(period_type = 'quarterly', {lags.quarterly:d}, {lags.yearly:d})"
    return f"greatest(add_months(report_date, {lag_months}), filing_date)"


def build_statement_intervals(
    statements: DataFrame, lags: PublicationLags = PublicationLags()
) -> DataFrame:
    """Build the interval, ``available_date`` through ``valid_to``, in which each value was the latest in its series.

    A report published after a newer one was never the latest, so it is dropped.
    """
    published = statements.filter(IS_REPORTED).selectExpr(
        "asset_id",
        *SERIES_KEYS,
        "report_date",
        f"{available_date_expr(lags)} AS available_date",
        "value",
    )
    newer_reports_window = f"PARTITION BY asset_id, {', '.join(SERIES_KEYS)} ORDER BY report_date DESC {PRECEDING_ROWS_FRAME}"
    intervals = published.selectExpr(
        "*", f"min(available_date) OVER ({newer_reports_window}) - 1 AS valid_to"
    )
    return intervals.filter("valid_to IS NULL OR available_date <= valid_to")


def join_fundamentals_asof(
    months: DataFrame, statements: DataFrame, lags: PublicationLags = PublicationLags()
) -> DataFrame:
    """Return the latest published value of each statement series as of the first day of each instrument-month."""
    intervals = build_statement_intervals(statements, lags).selectExpr(
        "*", "available_date AS valid_from"
    )
    return expand_intervals_to_months(
        intervals,
        months,
        "asset_id",
        [*SERIES_KEYS, "report_date", "available_date", "value"],
    )


def with_quarterly_items(
    months: DataFrame,
    statements: DataFrame,
    lags: PublicationLags,
    **items: tuple[str, str],
) -> DataFrame:
    """For each ``name=(statement type, line item)``, add ``<name>`` and ``<name>_date`` as of each month."""

    def build_item_history(name: str, statement_type: str, line_item: str) -> DataFrame:
        series = statements.filter(
            f"period_type = 'quarterly' AND statement_type = {literal(statement_type)}"
            f" AND line_item = {literal(line_item)}"
        )
        return build_statement_intervals(series, lags).selectExpr(
            "asset_id",
            "available_date AS month",
            f"value AS {name}",
            f"report_date AS {name}_date",
        )

    return asof_join(
        months,
        *(build_item_history(name, *item) for name, item in items.items()),
        key="asset_id",
        on="month",
    )


def with_market_caps(
    months: DataFrame,
    statements: DataFrame,
    splits: DataFrame,
    lags: PublicationLags = PublicationLags(),
) -> DataFrame:
    """Add start-of-month market cap, in local currency and USD, to currency-converted monthly total returns.

    The price is the last close of the previous calendar month. The share count is the latest published value,
    adjusted for splits between its report date and the price date.
    """
    months = with_quarterly_items(months, statements, lags, reported=SHARES_OUTSTANDING)
    is_consecutive = f"lag(month) OVER ({ASSET_MONTH_WINDOW}) = add_months(month, -1)"
    with_previous_close = months.selectExpr(
        "*",
        f"IF({is_consecutive}, lag(struct(end_date, end_close, end_rate)) OVER ({ASSET_MONTH_WINDOW}), NULL) AS opening",
    )
    # An instrument has at most one split per day, which bounds the size of the collected list.
    split_history = aggregate(
        parse_split_factors(splits),
        ["asset_id"],
        "sort_array(collect_list(struct(date, ratio))) AS splits",
    )
    split_applies = "split.date > reported_date AND split.date <= opening.end_date"
    cumulative_split_factor = f"reduce(splits, 1D, (total, split) -> IF({split_applies}, total * split.ratio, total))"
    return with_previous_close.join(split_history, "asset_id", "left").selectExpr(
        "* EXCEPT (reported, reported_date, opening, splits)",
        "opening.end_date AS price_date",
        "reported_date AS shares_date",
        f"IF(opening IS NOT NULL AND reported > 0, reported * coalesce({cumulative_split_factor}, 1), NULL) AS shares",
        f"shares * opening.end_close / {units_per_major('currency')} AS mktcap_local",
        "shares * (opening.end_close * opening.end_rate) AS mktcap_beg",
    )


def index_membership_asof(months: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the instrument-months that start within an index membership interval, with the membership start date."""
    # Deduplicate intervals that cover the same month starts by aligning their bounds to month boundaries.
    intervals = aggregate(
        memberships,
        [
            "index_id",
            "asset_id",
            "last_day(start_date - 1) + 1 AS valid_from",
            "trunc(end_date, 'month') AS valid_to",
        ],
        "min(start_date) AS start_date",
    )
    member_months = expand_intervals_to_months(
        intervals, months, "asset_id", ["index_id", "start_date"]
    )
    return aggregate(
        member_months,
        ["index_id", "month", "asset_id"],
        "min(start_date) AS member_since",
    )


def backfill_runs(statements: DataFrame) -> DataFrame:
    """Count the leading zeros in each statement series, which vendors backfill as placeholders."""
    group_keys = ["asset_id", *SERIES_KEYS]
    first_nonzero_date = f"min(IF(value <> 0, report_date, NULL)) OVER (PARTITION BY {', '.join(group_keys)})"
    values = statements.filter("value IS NOT NULL").selectExpr(
        "*", f"{first_nonzero_date} AS first_real"
    )
    leading_zero_count = "count_if(first_real IS NULL OR report_date < first_real)"
    return aggregate(
        values,
        group_keys,
        "count(*) AS n_values",
        f"{leading_zero_count} AS n_leading_zeros",
        f"{leading_zero_count} / count(*) AS placeholder_share",
        "min(first_real) AS first_usable_date",
    )


def assemble_equity_panel(
    months: DataFrame,
    common_equity: DataFrame,
    betas: DataFrame,
    delistings: DataFrame,
    screened_bars: DataFrame,
) -> DataFrame:
    """Build the monthly panel of active and delisted common equity, with market cap, beta, delisting and screen results."""
    flags = aggregate(
        screened_bars, ["asset_id", MONTH_EXPR], "bit_or(screen_flags) AS screen_flags"
    )
    panel = (
        months.join(common_equity, "asset_id", "left_semi")
        .join(flags, _ASSET_MONTH, "left")
        .join(betas.selectExpr(*_ASSET_MONTH, "beta_local"), _ASSET_MONTH, "left")
        .join(
            delistings.selectExpr(*_ASSET_MONTH, "delisting_return", "delisting_flag"),
            _ASSET_MONTH,
            "left",
        )
    )
    panel = panel.selectExpr(
        "*", "return_pit IS NOT NULL AND mktcap_beg IS NOT NULL AS in_clean_view"
    )
    return panel.selectExpr(*tables.EQUITY_PANEL.columns)


def with_market_factor(
    panel: DataFrame,
    factors: DataFrame,
    exchanges: DataFrame,
    lags: PublicationLags = PublicationLags(),
) -> DataFrame:
    """Add the regional market excess return for each month, and the latest value available at the start of the month."""
    aligned = align_factors(
        with_factor_region(panel, exchanges), factors, ["mkt_rf"], lags
    )
    return aligned.selectExpr(
        *panel.columns, "same_month_value AS mkt_rf", "known_value AS mkt_rf_known"
    )
