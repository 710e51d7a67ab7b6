"""Portfolio sorts and their comparison with the published factors.

The monthly cross-section grows with the universe, so all sorts use distributed exact ranking.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelwright.conventions import ASSET_MONTH_WINDOW, WORLD_REGION
from panelwright.functions.frames import aggregate
from panelwright.functions.numeric import correlation, weighted_mean
from panelwright.functions.ranking import quantile_bucket, with_group_rank
from panelwright.functions.text import literal, literals
from panelwright.operators.factors import (
    THREE_FACTORS,
    pivot_preferred_factors,
    get_monthly_factor_values,
)
from panelwright.operators.panel import IS_PLAUSIBLE
from panelwright.operators.point_in_time import (
    BOOK_EQUITY,
    NET_INCOME,
    TOTAL_ASSETS,
    with_quarterly_items,
)
from panelwright.session import checkpoint_reliably
from panelwright.settings import QualityGateSettings, PublicationLags

_IS_INVESTABLE = "return_usd IS NOT NULL AND mktcap_beg IS NOT NULL"
# The 30% and 70% breakpoints of Fama and French (1993), applied to ranked rows.
_TERCILE = "CASE WHEN 10 * rank <= 3 * n THEN 'low' WHEN 10 * rank > 7 * n THEN 'high' ELSE 'middle' END"


@dataclass(frozen=True)
class Signal:
    """A score expression, where higher values predict higher returns, and its corresponding published factor."""

    score: str
    published_factor: str


SIGNALS = {
    "size": Signal("-mktcap_beg", "smb"),
    "value": Signal("IF(book > 0, try_divide(book, mktcap_local), NULL)", "hml"),
    # Round so that zero cumulative returns tie instead of being ordered by floating-point error.
    "momentum": Signal("round(past_log_return, 10)", "umd"),
    "profitability": Signal("IF(book > 0, income / book, NULL)", "rmw"),
    "investment": Signal(
        "IF(assets > 0 AND assets_year_ago > 0, -assets / assets_year_ago, NULL)", "cma"
    ),
}


def compute_beta_sorted_returns(panel: DataFrame, portfolios: int = 5) -> DataFrame:
    """Compute mean monthly excess returns of equity portfolios sorted by the previous month-end beta."""
    lagged_beta_expr = f"IF(lag(month) OVER ({ASSET_MONTH_WINDOW}) = add_months(month, -1), lag(beta_local) OVER ({ASSET_MONTH_WINDOW}), NULL)"
    equities = panel.filter("asset_class = 'equity'").selectExpr(
        "*", f"{lagged_beta_expr} AS signal"
    )
    constituents = equities.filter(
        f"signal IS NOT NULL AND excess_return_usd IS NOT NULL AND {IS_PLAUSIBLE}"
    )
    constituents = checkpoint_reliably(
        constituents.selectExpr("asset_id", "month", "signal", "excess_return_usd")
    )
    return aggregate(
        with_group_rank(constituents, ["month"], ["signal", "asset_id"]),
        ["month", f"{quantile_bucket(portfolios)} AS quintile"],
        "count(*) AS n_assets",
        "avg(signal) AS mean_beta",
        "avg(excess_return_usd) AS mean_excess_return",
    )


def value_weighted_returns(equity_months: DataFrame) -> DataFrame:
    """Compute monthly USD returns per region, both weighted by beginning-of-month market cap and equal-weighted."""
    return aggregate(
        equity_months.filter(_IS_INVESTABLE),
        ["region", "month"],
        "count(*) AS n_assets",
        "sum(mktcap_beg) AS total_mktcap",
        f"{_portfolio_return_expr()} AS vw_return",
        "avg(return_usd) AS ew_return",
    )


def market_lead_lag(
    market_returns: DataFrame, factors: DataFrame, max_lag: int = 2
) -> DataFrame:
    """Correlate replicated market returns with published returns lagged by ``lag_months``. The best lag should be 0."""
    shifted = market_returns.selectExpr(
        "*", f"explode(sequence({-max_lag:d}, {max_lag:d})) AS lag_months"
    )
    shifted = shifted.selectExpr(
        "region", "lag_months", "vw_return", "add_months(month, -lag_months) AS month"
    )
    correlations = aggregate(
        shifted.join(
            get_monthly_factor_values(factors, ["mkt_rf"]), ["region", "month"], "left"
        ),
        ["region", "lag_months"],
        "count(vw_return, value) AS n_pairs",
        f"{correlation('vw_return', 'value')} AS correlation",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY region ORDER BY correlation DESC, lag_months)"
    )
    return correlations.selectExpr(
        "*", f"correlation IS NOT NULL AND {rank_expr} = 1 AS is_best"
    )


def compute_factor_replication(
    equity_months: DataFrame,
    statements: DataFrame,
    factors: DataFrame,
    lags: PublicationLags = PublicationLags(),
    gate_settings: QualityGateSettings = QualityGateSettings(),
) -> DataFrame:
    """Replicate the world market, size and value factors using 2x3 sorts and compare them with published factors."""
    with_fundamentals = with_quarterly_items(
        equity_months.filter(_IS_INVESTABLE), statements, lags, book=BOOK_EQUITY
    )
    ranked = _rank_by_signals(
        with_fundamentals.filter("book > 0"),
        [],
        {"size": "mktcap_beg", "value": SIGNALS["value"].score},
    )
    constituents = aggregate(
        ranked,
        ["month", "asset_id", "return_usd", "mktcap_beg"],
        "bool_or(signal = 'size' AND 2 * rank <= n) AS is_small",
        f"max(IF(signal = 'value', {_TERCILE}, NULL)) AS tercile",
    )

    def mean_return_expr(sizes: Sequence[str], terciles: Sequence[str]) -> str:
        return_exprs = [
            _portfolio_return_expr(f"{size} AND tercile = '{tercile}'")
            for size in sizes
            for tercile in terciles
        ]
        return f"({' + '.join(return_exprs)}) / {len(return_exprs)}"

    small = "is_small"
    big = "NOT is_small"
    terciles = ("low", "middle", "high")
    replicated = aggregate(
        constituents,
        ["month"],
        f"{_portfolio_return_expr()} AS own_market",
        f"{mean_return_expr([small], terciles)} - {mean_return_expr([big], terciles)} AS own_smb",
        f"{mean_return_expr([small, big], ['high'])} - {mean_return_expr([small, big], ['low'])} AS own_hml",
    )
    world_factors = factors.filter(
        f"region = {literal(WORLD_REGION)} AND model = 'FF3'"
    )
    published = pivot_preferred_factors(
        world_factors, "monthly", THREE_FACTORS
    ).withColumnRenamed("date", "month")
    comparison = replicated.join(published, "month", "left").selectExpr(
        "month",
        """stack(3, 'mkt_rf', own_market - coalesce(rf, 0), mkt_rf, 'smb', own_smb, smb, 'hml', own_hml, hml)
           AS (factor_name, own_return, published_return)""",
    )
    correlation_expr = correlation(
        "own_return", "published_return", "OVER (PARTITION BY factor_name)"
    )
    return comparison.selectExpr("*", f"{correlation_expr} AS correlation").selectExpr(
        "*",
        f"coalesce(correlation >= {gate_settings.factor_correlation}D, false) AS passed",
    )


def compute_signal_returns(
    equity_months: DataFrame,
    statements: DataFrame,
    lags: PublicationLags = PublicationLags(),
) -> DataFrame:
    """Compute monthly value-weighted long-short returns (top 30% minus bottom 30%) per signal and region.

    Scores use only data available at the start of the month. Momentum is the return over months t-12 to t-2
    (Jegadeesh and Titman 1993); the other signals follow Fama and French (2015).
    The world sort includes equities from all regions.
    """
    features = with_quarterly_items(
        equity_months,
        statements,
        lags,
        book=BOOK_EQUITY,
        income=NET_INCOME,
        assets=TOTAL_ASSETS,
    )
    window_template = "OVER (PARTITION BY asset_id ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND {} PRECEDING)"
    formation_window = window_template.format(2)
    year_ago_window = window_template.format(12)
    features = features.selectExpr(
        "*", "year(month) * 12 + month(month) AS month_no"
    ).selectExpr(
        "*",
        f"IF(count(return_pit) {formation_window} = 11, sum(log1p(return_pit)) {formation_window}, NULL) AS past_log_return",
        f"max(assets) {year_ago_window} AS assets_year_ago",
    )
    score_exprs = {name: signal.score for name, signal in SIGNALS.items()}
    explode_regions_expr = (
        f"explode(array_distinct(array(region, {literal(WORLD_REGION)}))) AS region"
    )
    constituents = features.filter(_IS_INVESTABLE).selectExpr(
        "* EXCEPT (region)", explode_regions_expr
    )
    ranked = _rank_by_signals(constituents, ["region"], score_exprs).selectExpr(
        "*", f"{_TERCILE} AS tercile"
    )
    long, short = (
        _portfolio_return_expr(f"tercile = '{tercile}'") for tercile in ("high", "low")
    )
    spreads = aggregate(
        ranked,
        ["signal", "region", "month"],
        "count(*) AS n_assets",
        f"{long} - {short} AS own_return",
    )
    return spreads.filter("own_return IS NOT NULL")


def evaluate_signal_replication(spreads: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute the premium, t-statistic and correlation with the published factor for each signal and region."""
    factor_names = literals(signal.published_factor for signal in SIGNALS.values())
    published = aggregate(
        factors.filter(
            f"frequency = 'monthly' AND factor_name IN ({factor_names}) AND value IS NOT NULL"
        ),
        ["factor_name AS published_factor", "region", "date AS month"],
        "min_by(value, model) AS published_return",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{signal.published_factor}'"
        for name, signal in SIGNALS.items()
    )
    mapped_spreads = spreads.selectExpr(
        "*", f"CASE signal {when_clauses} END AS published_factor"
    )
    return aggregate(
        mapped_spreads.join(published, ["published_factor", "region", "month"], "left"),
        ["signal", "region", "published_factor"],
        "count(*) AS n_months",
        "avg(n_assets) AS mean_assets",
        "avg(own_return) AS mean_return",
        "try_divide(avg(own_return) * sqrt(count(*)), stddev_samp(own_return)) AS t_statistic",
        "count(published_return) AS n_pairs",
        "avg(published_return) AS published_mean_return",
        "avg(own_return - published_return) AS mean_difference",
        f"{correlation('own_return', 'published_return')} AS correlation",
    )


def _rank_by_signals(
    equity_months: DataFrame, group_cols: Sequence[str], score_exprs: Mapping[str, str]
) -> DataFrame:
    """Unpivot non-null scores to one row per instrument-month and ``signal``, then rank them in a single pass."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in score_exprs.items())
    scored = equity_months.selectExpr(
        "asset_id",
        "month",
        *group_cols,
        "return_usd",
        "mktcap_beg",
        f"stack({len(score_exprs)}, {stack_args}) AS (signal, score)",
    )
    return with_group_rank(
        checkpoint_reliably(scored.filter("score IS NOT NULL")),
        ["signal", *group_cols, "month"],
        ["score", "asset_id"],
    )


def _portfolio_return_expr(condition: str = "true") -> str:
    return weighted_mean("return_usd", "mktcap_beg", condition)
