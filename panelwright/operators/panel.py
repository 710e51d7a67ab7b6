"""The monthly research panel and common queries against it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import NON_PANEL_EXCHANGES
from panelwright.functions.frames import aggregate, create_single_row_df
from panelwright.functions.joins import broadcast_if_small
from panelwright.functions.text import literal
from panelwright.operators.currency import with_currency_returns
from panelwright.operators.factors import compute_monthly_risk_free
from panelwright.operators.universe import (
    exclude_exchanges,
    with_factor_region,
    join_instruments,
)
from panelwright.settings import ScreenSettings

# A monthly return outside this range is more likely a data error than a real price move.
IS_PLAUSIBLE = "return_local BETWEEN -1 AND 2"
_IS_USABLE = f"data_quality_flag IN ('clean', 'no_beta') AND {IS_PLAUSIBLE}"


def monthly_panel(
    monthly_returns: DataFrame,
    betas: DataFrame,
    rates: DataFrame,
    factors: DataFrame,
    exchanges: DataFrame,
    screens: ScreenSettings = ScreenSettings(),
) -> DataFrame:
    """Join monthly returns in three currencies, excess returns and betas. Suspect rows are flagged, not dropped.

    The data has one risk-free rate per region, which is subtracted from both local and USD returns. There is no
    euro risk-free rate, so ``excess_return_eur`` equals ``return_eur``. ``beta_global`` and ``turnover_ratio`` are
    reserved and always null.
    """
    panel = with_currency_returns(
        exclude_exchanges(monthly_returns, NON_PANEL_EXCHANGES), rates
    )
    panel = with_factor_region(panel, exchanges)
    panel = panel.join(
        broadcast_if_small(compute_monthly_risk_free(factors)),
        ["region", "month"],
        "left",
    )
    panel = panel.join(betas, ["asset_id", "month"], "left").selectExpr(
        "*",
        "return_local - coalesce(risk_free, 0) AS excess_return_local",
        "return_usd - coalesce(risk_free, 0) AS excess_return_usd",
        "return_eur AS excess_return_eur",
        "double(NULL) AS beta_global",
        "double(NULL) AS turnover_ratio",
        f"""CASE WHEN beta_local IS NULL THEN 'no_beta'
                 WHEN abs(return_local) > {screens.extreme_return}D THEN 'extreme'
                 WHEN trading_days < {screens.thin_month_days:d} THEN 'thin'
                 ELSE 'clean' END AS data_quality_flag""",
    )
    return panel.selectExpr(*tables.PANEL.columns)


def profile_panel(panel: DataFrame) -> DataFrame:
    """Compute counts, date range, means and null counts per exchange, plus an ``(all)`` row for the whole panel."""
    asset_stats = aggregate(
        panel,
        ["asset_id", "exchange_code AS exchange"],
        "count(*) AS n_rows",
        "min(month) AS first_month",
        "max(month) AS last_month",
        "sum(return_local) AS return_sum",
        "count(return_local) AS n_returns",
        "sum(beta_local) AS beta_sum",
        "count(beta_local) AS n_betas",
    )
    default_totals = create_single_row_df(
        panel.sparkSession,
        "'(all)' AS exchange_code",
        "0L AS n_rows",
        "0L AS n_returns",
        "0L AS n_betas",
    )
    rollup_rows = asset_stats.selectExpr(
        "*", "explode(array(exchange, '(all)')) AS exchange_code"
    )
    return aggregate(
        rollup_rows.unionByName(default_totals, allowMissingColumns=True),
        ["exchange_code"],
        "sum(n_rows) AS n_rows",
        "count(asset_id) AS n_assets",
        "min(first_month) AS first_month",
        "max(last_month) AS last_month",
        "try_divide(sum(return_sum), sum(n_returns)) AS mean_return",
        "try_divide(sum(beta_sum), sum(n_betas)) AS mean_beta",
        "sum(n_rows - n_returns) AS null_returns",
        "sum(n_rows - n_betas) AS null_betas",
    )


def select_research_sample(
    panel: DataFrame, exchange: str, first_month: date
) -> DataFrame:
    """Select one exchange's usable rows with plausible returns, starting at ``first_month``."""
    sample = panel.filter(
        f"exchange_code = {literal(exchange)} AND month >= DATE '{first_month}' AND {_IS_USABLE}"
    )
    return sample.selectExpr(
        "asset_id",
        "month",
        "return_local",
        "beta_local",
        "median_price_local",
        "mean_volume",
        "trading_days",
    )


def top_performers(panel: DataFrame, assets: DataFrame, top_n: int = 5) -> DataFrame:
    """Select the ``top_n`` usable rows by local return for each exchange and month.

    Spark pushes the row number limit below the shuffle, so even a large exchange shuffles only the top
    rows from each task.
    """
    rank_expr = "row_number() OVER (PARTITION BY exchange_code, month ORDER BY return_local DESC, asset_id)"
    top_performers = (
        panel.filter(_IS_USABLE)
        .selectExpr("*", f"{rank_expr} AS place")
        .filter(f"place <= {top_n:d}")
    )
    return join_instruments(top_performers, assets, "name").selectExpr(
        "exchange_code",
        "month",
        "place",
        "asset_id",
        "name",
        "return_local",
        "beta_local",
        "median_price_local",
        "mean_volume",
    )
