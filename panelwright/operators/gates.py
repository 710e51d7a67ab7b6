"""Data quality gates. Each returns one row per checked item, with a ``passed`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import (
    ASSET_DATE_WINDOW,
    ASSET_MONTH_WINDOW,
    PRECEDING_ROWS_FRAME,
    INGESTION_ORDER,
    MONTH_EXPR,
)
from panelwright.functions.asof import AsOfLookup
from panelwright.functions.daymask import (
    build_day_masks,
    mask_before_day,
    mask_to_days,
    first_day_in_mask,
    last_day_in_mask,
    weekday_mask,
)
from panelwright.functions.frames import aggregate, union_all
from panelwright.functions.keyed import KeyedBatch, deduplicate_by_key
from panelwright.functions.text import literal
from panelwright.operators.calendars import IS_WEEKDAY
from panelwright.operators.cleaning import is_sentinel
from panelwright.operators.universe import join_instruments
from panelwright.session import checkpoint_reliably
from panelwright.settings import Anchors, QualityGateSettings, ScreenSettings

SPLIT_FACTOR_TOLERANCE = 1e-9

# Number of weekdays between an arbitrary reference Monday and the first day of the month.
_WEEKDAYS_BEFORE = "(datediff(month, DATE '1970-01-05') - weekday(month)) div 7 * 5 + least(weekday(month), 5)"


def coverage_gates(
    bars: DataFrame,
    assets: DataFrame,
    exchanges: DataFrame,
    gates: QualityGateSettings = QualityGateSettings(),
) -> DataFrame:
    """Check each instrument's completeness from first to last bar against its exchange's published calendar.

    Trading sessions are numbered sequentially, so gaps are measured by subtracting the session numbers of bars.
    """

    def session_number_expr(day: str) -> str:
        """Build SQL for the number of the first session on or after the given day of the month."""
        return f"first_session + bit_count({mask_before_day('sessions', day)})"

    monthly = _with_sessions(
        join_instruments(build_day_masks(bars, ["asset_id"]), assets, "exchange_code"),
        exchanges,
    )
    first_day = first_day_in_mask("days")
    last_day = last_day_in_mask("days")
    monthly = monthly.selectExpr(
        "*",
        "days & sessions AS present",
        "bit_count(present) AS n_present",
        f"IF(present = 0, NULL, {session_number_expr(first_day_in_mask('present'))}) AS first_present",
        f"IF(present = 0, NULL, {session_number_expr(last_day_in_mask('present'))}) AS last_present",
    )
    session_nums = (
        f"transform({mask_to_days('present')}, day -> {session_number_expr('day')})"
    )
    # Expand the bitmask into individual days only for months with a missing session between two bars.
    monthly = monthly.selectExpr(
        "*",
        f"IF(last_present - first_present < n_present, NULL, {session_nums}) AS numbers",
    )
    session_deltas = monthly.selectExpr(
        "*",
        f"first_present - max(last_present) OVER ({ASSET_MONTH_WINDOW} {PRECEDING_ROWS_FRAME}) AS step_in",
        "array_max(transform(numbers, (number, n) -> number - get(numbers, n - 1))) AS step_within",
    )
    asset_coverage = aggregate(
        session_deltas,
        ["asset_id", "exchange_code"],
        f"min(month + ({first_day} - 1)) AS first_date",
        f"max(month + ({last_day} - 1)) AS last_date",
        f"min({session_number_expr(first_day)}) AS born",
        f"max({session_number_expr(f'{last_day} + 1')}) AS gone",
        "min(first_present) AS first_present",
        "max(last_present) AS last_present",
        "sum(n_present) AS n_present",
        "max(greatest(step_in, step_within)) - 1 AS inner_gap",
    )
    return asset_coverage.selectExpr(
        "asset_id",
        "exchange_code",
        "first_date",
        "last_date",
        "gone - born AS n_expected",
        "n_present",
        "try_divide(n_present, n_expected) AS completeness",
        "coalesce(greatest(first_present - born, inner_gap, gone - last_present - 1), n_expected) AS longest_gap",
        f"100 * n_present >= {gates.min_completeness_pct:d} * n_expected AS passed",
    )


def _with_sessions(monthly: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Add the bitmask of each month's scheduled ``sessions`` and the sequence number of its ``first_session``."""
    holidays = exchanges.selectExpr(
        "exchange_code", "explode(holidays) AS date"
    ).filter(IS_WEEKDAY)
    holiday_masks = build_day_masks(holidays, ["exchange_code"]).selectExpr(
        "*",
        "sum(bit_count(days)) OVER (PARTITION BY exchange_code ORDER BY month) AS total",
    )
    holiday_lookup = AsOfLookup(
        holiday_masks,
        "exchange_code",
        "month",
        "struct(month, days, total)",
        step="MONTH",
    )
    return holiday_lookup.attach(
        monthly, "exchange_code", "month", "closed"
    ).selectExpr(
        *monthly.columns,
        "IF(closed.month = month, closed.days, 0) AS closed_days",
        f"{weekday_mask('month')} & ~closed_days AS sessions",
        f"{_WEEKDAYS_BEFORE} - coalesce(closed.total, 0) + bit_count(closed_days) AS first_session",
    )


def breadth_gates(
    bars: DataFrame,
    assets: DataFrame,
    calendar: DataFrame,
    screens: ScreenSettings = ScreenSettings(),
    gates: QualityGateSettings = QualityGateSettings(),
) -> DataFrame:
    """Check each exchange's instrument count for every month it spans, and report sentinel and missing-bar rates."""
    asset_months = aggregate(
        bars,
        ["asset_id", MONTH_EXPR],
        "count(*) AS bars",
        f"count_if({is_sentinel(screens)}) AS sentinels",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )
    asset_months = checkpoint_reliably(
        join_instruments(asset_months, assets, "exchange_code")
    )
    actual = aggregate(
        asset_months,
        ["exchange_code", "month"],
        "count(*) AS assets",
        "sum(bars) AS bars",
        "sum(sentinels) AS sentinels",
    )
    # A running sum of start (+1) and end (-1) events gives the number of active instruments on each day.
    active_ranges = aggregate(
        asset_months,
        ["asset_id", "exchange_code"],
        "min(first_date) AS born",
        "max(last_date) + 1 AS gone",
    )
    events = active_ranges.selectExpr(
        "exchange_code", "stack(2, born, 1, gone, -1) AS (date, change)"
    )
    net_changes = aggregate(events, ["exchange_code", "date"], "sum(change) AS change")
    daily_counts = calendar.join(
        net_changes, ["exchange_code", "date"], "left"
    ).selectExpr(
        "*",
        "sum(coalesce(change, 0)) OVER (PARTITION BY exchange_code ORDER BY date) AS alive",
    )
    expected = aggregate(
        daily_counts,
        ["exchange_code", MONTH_EXPR],
        "sum(IF(is_trading_day, alive, 0)) AS n_expected",
    )
    return expected.join(actual, ["exchange_code", "month"], "left").selectExpr(
        "exchange_code",
        "month",
        "coalesce(assets, 0) AS n_assets",
        "coalesce(bars, 0) AS n_bars",
        "sentinels / bars AS sentinel_share",
        "n_expected",
        "try_divide(n_expected - n_bars, n_expected) AS gap_share",
        f"n_assets >= {gates.min_monthly_assets:d} AS passed",
    )


def compare_with_benchmark(
    extract: DataFrame,
    bars: DataFrame,
    gates: QualityGateSettings = QualityGateSettings(),
) -> DataFrame:
    """Reconcile returns against an independent price extract, using only dates present in both sources."""
    deduplicated = deduplicate_by_key(
        extract.filter(
            "asset_id IS NOT NULL AND date IS NOT NULL AND adjusted_close > 0"
        ),
        tables.BAR_KEY,
        INGESTION_ORDER,
    )
    benchmark = KeyedBatch(
        deduplicated.selectExpr(*tables.BAR_KEY, "adjusted_close AS outside_close"),
        tables.BAR_KEY,
    )
    actual, expected = (
        f"{close} / lag({close}) OVER ({ASSET_DATE_WINDOW}) - 1"
        for close in ("adjusted_close", "outside_close")
    )
    matched = benchmark.narrow(bars).join(benchmark.rows, list(tables.BAR_KEY))
    differences = matched.selectExpr(
        "asset_id", f"abs(({actual}) - ({expected})) AS difference"
    )
    mismatch_count = f"count_if(difference > {gates.extract_tolerance}D)"
    return aggregate(
        differences.filter("difference IS NOT NULL"),
        ["asset_id"],
        "count(*) AS n_pairs",
        "max(difference) AS max_difference",
        f"{mismatch_count} AS n_mismatches",
        f"{mismatch_count} = 0 AS passed",
    )


def check_anchor_events(
    daily: DataFrame,
    factors: DataFrame,
    lead_lag: DataFrame,
    anchors: Anchors,
    gates: QualityGateSettings = QualityGateSettings(),
) -> DataFrame:
    """Check that a known crash and split occur on their dates, and market returns correlate with published ones."""
    region_filter = f"region = {literal(anchors.region)}"
    crash = factors.filter(
        f"{region_filter} AND frequency = 'monthly' AND model = 'FF3' AND factor_name = 'mkt_rf'"
        f" AND date = DATE '{anchors.crash_month}'"
    ).selectExpr(
        "'crash_month' AS anchor",
        "max(value) AS observed",
        f"abs(max(value) - {anchors.crash_return}D) <= {anchors.crash_tolerance}D AS passed",
    )
    split = (
        daily.filter(
            f"asset_id = {literal(anchors.split_asset)} AND date >= DATE '{anchors.split_date}'"
        )
        .selectExpr(
            "min_by(struct(split_factor, return_pit, return_vendor), date) AS bar"
        )
        .selectExpr(f"""stack(2,
                'split_date', bar.split_factor,
                abs(bar.split_factor - {anchors.split_factor}D) <= {SPLIT_FACTOR_TOLERANCE}D,
                'split_return', bar.return_pit,
                abs(bar.return_pit - bar.return_vendor) <= {gates.vendor_tolerance}D
            ) AS (anchor, observed, passed)""")
    )
    alignment = lead_lag.filter(f"{region_filter} AND lag_months = 0").selectExpr(
        "'market_alignment' AS anchor",
        "max(correlation) AS observed",
        f"max(correlation) >= {gates.factor_correlation}D AS passed",
    )
    return union_all([crash, split, alignment]).selectExpr(
        "anchor", "observed", "passed IS TRUE AS passed"
    )
