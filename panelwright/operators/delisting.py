"""Delisting returns. Omitting them overstates the returns of small firms, which fail most often."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import aggregate
from panelwright.functions.numeric import compound_returns
from panelwright.functions.ranking import quantile_bucket, with_group_rank
from panelwright.functions.text import literals
from panelwright.settings import DelistingSettings


def failure_return_expr(settings: DelistingSettings) -> str:
    """Return a SQL expression for the imputed return of a performance delisting, based on the venue."""
    is_dealer = f"array_contains(array({literals(settings.dealer_venues)}), venue)"
    return f"IF({is_dealer}, {settings.dealer_return}D, {settings.exchange_return}D)"


def delisting_return_expr(settings: DelistingSettings) -> str:
    """Return a SQL expression for the realised delisting return, imputed if missing for a performance delisting."""
    return f"coalesce(realized_return, IF(delist_reason = 'performance', {failure_return_expr(settings)}, NULL))"


def delisting_returns(
    assets: DataFrame,
    monthly_returns: DataFrame,
    settings: DelistingSettings = DelistingSettings(),
) -> DataFrame:
    """Compute each delisting return and compound it into the instrument's last month up to the delisting date.

    The realised return is used where available. Missing returns are imputed only for performance delistings.
    """
    delisted = assets.filter("delist_date IS NOT NULL").selectExpr(
        "asset_id",
        "delist_date",
        f"{delisting_return_expr(settings)} AS delisting_return",
        """CASE WHEN realized_return IS NOT NULL THEN 'realized'
                WHEN delist_reason = 'performance' THEN 'imputed' ELSE 'missing' END AS delisting_flag""",
    )
    listed_month = "IF(month <= delist_date, month, NULL)"
    final_returns = aggregate(
        delisted.join(
            monthly_returns.selectExpr("asset_id", "month", "return_pit"),
            "asset_id",
            "left",
        ),
        delisted.columns,
        f"max({listed_month}) AS month",
        f"max_by(return_pit, {listed_month}) AS return_pit",
    )
    adjusted_return = f"coalesce({compound_returns('return_pit', 'delisting_return')}, return_pit, delisting_return)"
    final_returns = final_returns.selectExpr(
        "*", f"IF(month IS NULL, NULL, {adjusted_return}) AS adjusted_return"
    )
    return final_returns.selectExpr(*tables.DELISTING_RETURNS.columns)


def delisting_bias(
    equity_months: DataFrame, delistings: DataFrame, buckets: int = 10
) -> DataFrame:
    """Compare mean returns with and without delisting returns by monthly size decile (1 is the smallest firms)."""
    join_keys = ["asset_id", "month"]
    eligible = equity_months.filter("return_pit IS NOT NULL AND mktcap_beg IS NOT NULL")
    ranked = with_group_rank(
        eligible.selectExpr(*join_keys, "return_pit", "mktcap_beg"),
        ["month"],
        ["mktcap_beg", "asset_id"],
    )
    mean_adjusted_return = "avg(coalesce(adjusted_return, return_pit))"
    return aggregate(
        ranked.join(
            delistings.selectExpr(*join_keys, "delisting_return", "adjusted_return"),
            join_keys,
            "left",
        ),
        [f"{quantile_bucket(buckets)} AS decile"],
        "count(*) AS n_rows",
        "count(delisting_return) AS n_delistings",
        "avg(return_pit) AS mean_return",
        f"{mean_adjusted_return} AS mean_adjusted_return",
        f"{mean_adjusted_return} - avg(return_pit) AS gap",
    )
