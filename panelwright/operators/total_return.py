"""Point-in-time total returns.

Vendors restate adjusted prices after every corporate action, which introduces look-ahead bias.
These returns use only the traded close and the splits and dividends up to each day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelwright.conventions import PRECEDING_ROWS_FRAME, MONTH_EXPR
from panelwright.functions.frames import aggregate
from panelwright.functions.keyed import deduplicate_by_key
from panelwright.functions.numeric import correlation, is_positive
from panelwright.functions.tasks import repartition_if_large
from panelwright.operators.currency import UsdConverter
from panelwright.settings import QualityGateSettings, ScreenSettings

_DECIMAL = r" *(\d+\.?\d*|\.\d+) *"
_SPLIT_RATIO = rf"r'^{_DECIMAL}/{_DECIMAL}\z'"
_NEW, _OLD = (
    f"try_cast(regexp_extract(split_ratio, {_SPLIT_RATIO}, {group}) AS double)"
    for group in (1, 2)
)
_RATIO = f"try_divide({_NEW}, {_OLD})"

# Splits and stock dividends use small-integer ratios or whole percentages. A ratio with none of
# these denominators is a price adjustment recorded as a split.
SPLIT_DENOMINATORS = (*range(1, 21), 100)
# Maximum deviation of (1 + vendor return) * announced ratio from 1 for a price drop to match that ratio.
FALL_TOLERANCE = 0.01
# A payout of at least this fraction of the price is usually paid in kind.
LARGE_PAYOUT_YIELD = 0.10
# Margin by which the vendor return must exceed the point-in-time return to suggest an unreported action.
HIDDEN_ADJUSTMENT = 0.02
# Relative tolerance by denominator. An unreported factor that matches is an ordinary action missing from the feed.
MISSED_SPLIT_TOLERANCES = {2: 0.01, 3: 0.002, 20: 0.002}


def parse_split_factors(splits: DataFrame) -> DataFrame:
    """Parse split ratios into new shares per old share, dropping invalid ones."""
    return splits.selectExpr("asset_id", "date", f"{_RATIO} AS ratio").filter(
        is_positive("ratio")
    )


def extract_dividend_amounts(
    dividends: DataFrame, screens: ScreenSettings = ScreenSettings()
) -> DataFrame:
    """Return dividend amounts that are positive and below the sentinel price, preferring unadjusted values."""
    amounts = dividends.selectExpr(
        "asset_id", "date", "coalesce(unadjusted_value, value) AS amount"
    )
    return amounts.filter(f"amount > 0 AND amount < {screens.sentinel_price}D")


def with_total_returns(
    bars: DataFrame,
    splits: DataFrame,
    dividends: DataFrame,
    screens: ScreenSettings = ScreenSettings(),
) -> DataFrame:
    """Add corporate actions, point-in-time and vendor returns, and the total return index ``tri`` to valid bars.

    A bar with a sentinel close has ``is_priced`` false and is skipped. An action takes effect on
    the first priced bar on or after its date. Bars and actions are unioned so that they need only one shuffle,
    and each action is matched to the bar that has the same previous priced bar.
    """
    timeline = bars.selectExpr("*", f"close < {screens.sentinel_price}D AS is_priced")
    for actions in (
        parse_split_factors(splits),
        extract_dividend_amounts(dividends, screens),
    ):
        timeline = timeline.unionByName(actions, allowMissingColumns=True)

    # Actions have a null is_priced, so they sort before the bar with the same date.
    order_cols = ["date", "is_priced"]
    over_preceding = f"OVER (PARTITION BY asset_id ORDER BY {', '.join(order_cols)} {PRECEDING_ROWS_FRAME})"
    timeline = repartition_if_large(timeline, "asset_id").selectExpr(
        "*",
        *(
            f"last(IF(is_priced, {name}, NULL), true) {over_preceding} AS previous_{name}"
            for name in ("date", "close", "adjusted_close")
        ),
    )
    action_window = _cumulative_window(["asset_id", "previous_date"], order_cols)
    daily = timeline.withColumns(
        {
            "ratio": F.product("ratio").over(action_window),
            "amount": F.sum("amount").over(action_window),
        }
    )
    has_previous_bar = "is_priced AND previous_date IS NOT NULL"
    daily = daily.filter("is_priced IS NOT NULL").selectExpr(
        "*",
        f"{has_previous_bar} AND ratio IS NOT NULL AS has_split",
        f"IF({has_previous_bar}, coalesce(ratio, 1), 1) AS split_factor",
        f"IF({has_previous_bar}, coalesce(amount, 0), 0) AS dividend",
    )
    daily = daily.selectExpr(
        "* EXCEPT (ratio, amount)",
        "IF(is_priced, (close + dividend) * split_factor / previous_close - 1, NULL) AS return_pit",
        "IF(is_priced, adjusted_close / previous_adjusted_close - 1, NULL) AS return_vendor",
    )
    growth = F.product(F.expr("coalesce(1 + return_pit, 1)"))
    # Including previous_date in the ordering lets this window reuse the sort from action_window.
    return daily.withColumn(
        "tri", growth.over(_cumulative_window(["asset_id"], ["previous_date", "date"]))
    )


def find_divergent_days(
    daily: DataFrame, gates: QualityGateSettings = QualityGateSettings()
) -> DataFrame:
    """Return days where point-in-time and vendor returns diverge, usually due to a missing or misdated action."""
    return daily.filter(_is_divergent(gates)).selectExpr(
        "asset_id", "date", "return_pit", "return_vendor"
    )


def reconcile_returns(
    daily: DataFrame, gates: QualityGateSettings = QualityGateSettings()
) -> DataFrame:
    """Measure the correlation and divergence between each instrument's point-in-time and vendor returns."""
    stats = aggregate(
        daily,
        ["asset_id"],
        "count(return_pit) AS n_pairs",
        f"{correlation('return_pit', 'return_vendor')} AS correlation",
        f"count_if({_is_divergent(gates)}) AS n_divergent",
        f"min(IF({_is_divergent(gates)}, date, NULL)) AS first_divergent_date",
    )
    return stats.selectExpr(
        "*", f"coalesce(correlation > {gates.vendor_correlation}D, false) AS passed"
    )


def get_effective_actions(notices: DataFrame) -> DataFrame:
    """Return each action's latest notice unless it is cancelled or has no ex-date. An invalid ``ratio`` is null."""
    latest = deduplicate_by_key(notices, ["action_id"], ["-notice_id"])
    effective = latest.filter(
        "ex_date IS NOT NULL AND lower(status) IS DISTINCT FROM 'cancelled'"
    )
    ratio_expr = f"IF({is_positive(_RATIO)}, {_RATIO}, NULL) AS ratio"
    return effective.selectExpr(
        "asset_id", "ex_date", "lower(kind) AS kind", ratio_expr
    )


def flag_spinoffs(daily: DataFrame, notices: DataFrame) -> DataFrame:
    """Flag total returns affected by a spin-off or rights issue as ``low_confidence``, without changing their values.

    An action applies to the first priced bar on or after its ex-date. An action whose kind is split, other or null
    is ``suspected`` if that bar has no recorded split and the vendor's price drop matches the announced ratio.
    """
    is_ambiguous = "coalesce(kind, 'other') IN ('split', 'other') AND ratio > 1"
    candidates = get_effective_actions(notices).filter(
        f"kind IN ('spinoff', 'rights') OR ({is_ambiguous})"
    )
    action_counts = aggregate(
        candidates,
        [
            "asset_id",
            "ex_date",
            f"IF({is_ambiguous}, 'suspected', kind) AS sort",
            f"IF({is_ambiguous}, ratio, NULL) AS fall",
        ],
        "count(*) AS n",
    )
    actions = aggregate(
        action_counts,
        ["asset_id"],
        "collect_list(struct(ex_date, sort, fall, n)) AS actions",
    )
    drop_matches = f"split_factor = 1 AND return_vendor < 0 AND abs((1 + return_vendor) * one.fall - 1) <= {FALL_TOLERANCE}D"
    applies_to_bar = f"one.ex_date > previous_date AND one.ex_date <= date AND (one.sort <> 'suspected' OR ({drop_matches}))"
    joined = daily.join(actions, "asset_id", "left").selectExpr(
        "*", f"filter(actions, one -> {applies_to_bar}) AS due"
    )
    return joined.selectExpr(
        "asset_id",
        "date",
        "return_pit",
        "coalesce(reduce(due.n, 0L, (total, n) -> total + n), 0) AS n_actions",
        "get(array_intersect(array('spinoff', 'rights', 'suspected'), due.sort), 0) AS action_kind",
        "n_actions > 0 AS low_confidence",
    )


def get_announced_distributions(notices: DataFrame) -> DataFrame:
    """Return the spin-offs and rights issues in effect per their latest notice, with the price ``ratio`` if valid.

    Actions whose kind is split or other are also included if their ratio is irregular.
    """
    is_misclassified = f"kind IN ('split', 'other') AND {_is_irregular('ratio')}"
    return (
        get_effective_actions(notices)
        .filter(f"kind IN ('spinoff', 'rights') OR ({is_misclassified})")
        .drop("kind")
    )


def detect_spinoff_distortions(daily: DataFrame, notices: DataFrame) -> DataFrame:
    """Find returns that are probably distorted by a spin-off or rights issue.

    The price feeds record neither event, so they are detected from issuer notices or by heuristics:

    * ``announced``: the first priced bar on or after an ex-date from :func:`get_announced_distributions`;
    * ``fractional_split``: an irregular ratio above 1, such as 1319/1000, which adjusts only the price;
    * ``large_payout``: a dividend too large to be paid in cash from earnings;
    * ``hidden_adjustment``: the vendor offset a price drop with an adjustment factor that is not a split
      ratio, without reporting any action.

    ``confidence`` is the fraction of the holder's value that remains in the quoted price. The rest was paid in
    securities whose value the vendor could only estimate.
    """
    implied_factor = "try_divide(1 + return_vendor, 1 + return_pit)"
    is_hidden_adjustment = f"""
        split_factor = 1 AND dividend = 0 AND abs(return_vendor) < -return_pit AND {implied_factor} > 1 + {HIDDEN_ADJUSTMENT}D
        AND NOT {_is_fraction(implied_factor, MISSED_SPLIT_TOLERANCES)}"""
    distributions = get_announced_distributions(notices)
    actions = aggregate(
        distributions, ["asset_id"], "collect_set(struct(ex_date, ratio)) AS actions"
    )
    bar_actions = "filter(actions, action -> action.ex_date > previous_date AND action.ex_date <= date)"
    announced_factor = (
        f"reduce({bar_actions}, 1D, (total, action) -> total * action.ratio)"
    )
    rules = {
        "announced": (
            f"array_size({bar_actions}) > 0",
            f"greatest(coalesce({announced_factor}, 1 / (1 + return_pit)), 1)",
        ),
        "fractional_split": (_is_irregular("split_factor"), "split_factor"),
        "large_payout": (
            f"dividend * split_factor >= {LARGE_PAYOUT_YIELD}D * previous_close",
            "1 + dividend / close",
        ),
        "hidden_adjustment": (is_hidden_adjustment, implied_factor),
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{reason}' AS reason, {factor} AS adjustment_factor)"
        for reason, (condition, factor) in rules.items()
    )
    classified = daily.join(actions, "asset_id", "left").selectExpr(
        "*", f"CASE {when_clauses} END AS trace"
    )
    return classified.filter("trace IS NOT NULL").selectExpr(
        "asset_id",
        "date",
        "return_pit",
        "return_vendor",
        "trace.*",
        "1 / trace.adjustment_factor AS confidence",
    )


def compound_monthly_returns(daily: DataFrame) -> DataFrame:
    """Compound the daily total returns of priced bars into month-end to month-end returns."""
    return aggregate(
        daily,
        ["asset_id", MONTH_EXPR],
        "min(coalesce(previous_date, date)) AS start_date",
        "max(date) AS end_date",
        "max_by(close, date) AS end_close",
        (F.product(F.expr("1 + return_pit")) - 1).alias("return_pit"),
    )


def get_month_end_bars(
    bars: DataFrame, screens: ScreenSettings = ScreenSettings()
) -> DataFrame:
    """Return each month's last priced bar. Avoiding a window allows partial aggregation before the shuffle."""
    priced = bars.filter(f"close < {screens.sentinel_price}D")
    return aggregate(
        priced,
        ["asset_id", MONTH_EXPR],
        "max(date) AS end_date",
        "max_by(close, date) AS end_close",
    )


def with_converted_returns(monthly: DataFrame, converter: UsdConverter) -> DataFrame:
    """Add ``return_usd``, using the FX rates on each return's exact start and end dates."""
    with_rates = converter.with_instrument_rates(
        monthly, start_rate="start_date", end_rate="end_date"
    )
    return with_rates.selectExpr(
        "*", "try_divide((1 + return_pit) * end_rate, start_rate) - 1 AS return_usd"
    )


def with_euro_returns(monthly: DataFrame, converter: UsdConverter) -> DataFrame:
    """Add ``return_eur`` by converting ``return_usd`` at the FX rates on each return's start and end dates."""
    with_rates = converter.with_euro_rates(
        monthly, start_euro="start_date", end_euro="end_date"
    )
    return with_rates.selectExpr(
        *monthly.columns, "(1 + return_usd) * start_euro / end_euro - 1 AS return_eur"
    )


def _is_irregular(ratio: str) -> str:
    return f"{ratio} > 1 AND NOT {_is_fraction(ratio, dict.fromkeys(SPLIT_DENOMINATORS, 1e-6))}"


def _is_fraction(factor: str, tolerances: Mapping[int, float]) -> str:
    """Build a SQL predicate: ``factor`` is an integer over one of the denominators, within its relative tolerance."""
    allowed = ", ".join(
        f"struct({denom} AS parts, {tolerance}D AS slack)"
        for denom, tolerance in tolerances.items()
    )
    return f"exists(array({allowed}), a -> abs({factor} - rint({factor} * a.parts) / a.parts) <= a.slack * {factor})"


def _cumulative_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _is_divergent(gates: QualityGateSettings) -> str:
    return f"abs(return_pit - return_vendor) > {gates.vendor_tolerance}D"
