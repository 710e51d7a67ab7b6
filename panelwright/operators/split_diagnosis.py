"""Reconcile the splits feed against the vendor's adjusted prices to find confirmed, missed and misdated splits.

A day's gap is the ratio of the vendor's gross return to the recomputed one. A missed split produces one gap equal
to its ratio. A misdated split produces two offsetting gaps: one on the actual date and one on the recorded date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.numeric import simplest_fraction
from panelwright.settings import ScreenSettings, SplitSettings

DIAGNOSES = ("confirmed", "unconfirmed", "missed", "misdated")


def diagnose_splits(
    daily_returns: DataFrame,
    split_settings: SplitSettings = SplitSettings(),
    screen_settings: ScreenSettings = ScreenSettings(),
) -> DataFrame:
    """Classify each recorded split and each unrecorded jump in daily total returns, skipping sentinel prices.

    A recorded and an unrecorded jump that offset each other are merged into one ``misdated`` split on the unrecorded
    jump's date, provided each is the other's nearest match. Ties go to the earlier date. ``new_shares`` and
    ``old_shares`` give the simplest split ratio consistent with the prices.

    The band join between jumps is implemented as a range window that reuses the bars' existing partitioning. The
    window frame holds at most one row per day, even for an instrument that jumps every day.
    """
    valid_returns = daily_returns.filter(
        f"greatest(adjusted_close, previous_adjusted_close) < {screen_settings.sentinel_price}D"
    )
    events = valid_returns.filter("previous_date IS NOT NULL").selectExpr(
        "asset_id",
        "date",
        "try_divide(1 + return_vendor, 1 + return_pit) AS gap",
        "gap * split_factor AS implied_ratio",
        "split_factor <> 1 AS is_booked",
        f"(greatest(gap, try_divide(1, gap)) > {split_settings.jump}D) IS TRUE AS is_jump",
    )
    range_frame = f"RANGE BETWEEN {split_settings.pairing_days:d} PRECEDING AND {split_settings.pairing_days:d} FOLLOWING"
    pairing_window = (
        f"OVER (PARTITION BY asset_id ORDER BY unix_date(date) {range_frame})"
    )
    with_nearby_jumps = events.filter("is_booked OR is_jump").selectExpr(
        "*",
        f"collect_list(IF(is_jump, struct(date, gap, is_booked), NULL)) {pairing_window} AS jumps",
    )
    is_offsetting = f"is_jump AND other.is_booked <> is_booked AND abs(gap * other.gap - 1) <= {split_settings.pairing_tolerance}D"
    distances_expr = f"transform(filter(jumps, other -> {is_offsetting}).date, day -> struct(abs(datediff(day, date)), day))"
    with_nearest_match = with_nearby_jumps.selectExpr(
        "* EXCEPT (jumps)", f"array_min({distances_expr}).day AS nearest"
    )
    is_mutual_match = f"array_contains(collect_list(array(date, nearest)) {pairing_window}, array(nearest, date))"
    paired = with_nearest_match.selectExpr(
        "*", f"IF({is_mutual_match}, nearest, NULL) AS booked_date"
    )

    lower_bound, upper_bound = (
        f"implied_ratio * (1 {sign} {split_settings.ratio_tolerance}D)" for sign in "-+"
    )
    is_plausible = f"implied_ratio BETWEEN {1 / split_settings.largest_ratio}D AND {split_settings.largest_ratio}D"
    findings = paired.filter("NOT is_booked OR booked_date IS NULL").selectExpr(
        "*",
        """CASE WHEN booked_date IS NOT NULL THEN 'misdated' WHEN NOT is_booked THEN 'missed'
                WHEN is_jump THEN 'unconfirmed' ELSE 'confirmed' END AS diagnosis""",
        f"IF({is_plausible}, {simplest_fraction(lower_bound, upper_bound)}, NULL) AS ratio",
    )
    with_share_counts = findings.selectExpr(
        "*", "ratio.numerator AS new_shares", "ratio.denominator AS old_shares"
    )
    return with_share_counts.selectExpr(*tables.SPLIT_FINDINGS.columns)
