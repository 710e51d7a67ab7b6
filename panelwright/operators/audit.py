"""Data quality metrics and integrity checks for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright import tables
from panelwright.functions.daymask import build_day_masks
from panelwright.functions.frames import aggregate, as_metrics, to_columns, union_all
from panelwright.operators.universe import join_instruments
from panelwright.operators.worklists import get_currencies_in_use
from panelwright.settings import ScreenSettings

# A metric is reported as an issue when its count exceeds this threshold.
ISSUE_LIMITS = {
    "null_adjusted_close": 0,
    "nonpositive_adjusted_close": 100,
    "sentinel_dividends": 0,
    "missing_fx": 0,
}

CHECKED_TABLES = (
    tables.EXCHANGES,
    tables.ASSETS,
    tables.PRICES,
    tables.STAGED_PRICES,
    tables.SPLITS,
    tables.DIVIDENDS,
    tables.STATEMENTS,
    tables.FX,
)

_PRICE_ISSUE_CONDITIONS = {
    "null_close": "close IS NULL",
    "null_adjusted_close": "adjusted_close IS NULL",
    "nonpositive_adjusted_close": "adjusted_close <= 0",
    "null_volume": "volume IS NULL",
}


def profile_raw_prices(prices: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row with the counts, date range and quality issues of raw bars for known instruments."""
    per_asset = aggregate(
        prices,
        ["asset_id"],
        "count(*) AS n_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in _PRICE_ISSUE_CONDITIONS.items()
        ),
    )
    return join_instruments(per_asset, assets).selectExpr(
        f"{_sum_or_zero_expr('n_rows')} AS price_rows",
        "count(*) AS price_assets",
        "min(first_date) AS first_date",
        "max(last_date) AS last_date",
        *(f"{_sum_or_zero_expr(name)} AS {name}" for name in _PRICE_ISSUE_CONDITIONS),
    )


def profile_corporate_actions(
    splits: DataFrame,
    dividends: DataFrame,
    assets: DataFrame,
    settings: ScreenSettings = ScreenSettings(),
) -> DataFrame:
    """Return one row counting the splits, dividends and sentinel dividend amounts of known instruments."""
    events = splits.selectExpr("asset_id", "true AS is_split").unionByName(
        dividends.selectExpr("asset_id", "false AS is_split", "value"),
        allowMissingColumns=True,
    )
    per_asset = aggregate(
        events,
        ["asset_id"],
        "count_if(is_split) AS splits",
        "count_if(NOT is_split) AS dividends",
        f"count_if(value > {settings.sentinel_price}D) AS sentinels",
    )
    return join_instruments(per_asset, assets).selectExpr(
        f"{_sum_or_zero_expr('splits')} AS split_events",
        "count_if(splits > 0) AS split_assets",
        f"{_sum_or_zero_expr('dividends')} AS dividend_events",
        "count_if(dividends > 0) AS dividend_assets",
        f"{_sum_or_zero_expr('sentinels')} AS sentinel_dividends",
    )


def find_missing_fx(assets: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the currencies in use that have no stored FX rate."""
    quoted_currencies = rates.selectExpr("base_currency AS currency").distinct()
    return get_currencies_in_use(assets).join(
        quoted_currencies, "currency", "left_anti"
    )


def compute_audit_metrics(
    prices: DataFrame, histories: DataFrame, actions: DataFrame, missing_fx: DataFrame
) -> DataFrame:
    """Combine the profiles into one row per metric, plus an ``issues`` row counting the metrics over their limit."""
    summaries = (
        prices.drop("first_date", "last_date"),
        histories.selectExpr(
            f"{_sum_or_zero_expr('n_obs - n_extreme - n_sentinel')} AS clean_rows",
            f"{_sum_or_zero_expr('n_extreme')} AS extreme_rows",
            f"{_sum_or_zero_expr('n_sentinel')} AS sentinel_rows",
        ),
        actions,
        missing_fx.selectExpr("count(*) AS missing_fx"),
    )
    metrics = union_all(as_metrics(summary) for summary in summaries)
    is_issue = " OR ".join(
        f"(metric = '{name}' AND n > {limit})" for name, limit in ISSUE_LIMITS.items()
    )
    with_issue_count = (
        metrics.selectExpr("*", f"{is_issue} AS is_issue")
        .rollup(F.expr("metric"))
        .agg(
            *to_columns(
                "IF(grouping(metric) = 1, count_if(is_issue), sum(n)) AS n",
                "bool_or(is_issue) AS is_issue",
            )
        )
    )
    return with_issue_count.selectExpr(
        "coalesce(metric, 'issues') AS metric", "n", "is_issue"
    )


def integrity_checks(
    frames: Mapping[tables.Table, DataFrame], monthly_returns: DataFrame
) -> DataFrame:
    """Count duplicate keys, orphan rows, missing months and null closes in ``CHECKED_TABLES`` and monthly returns."""
    assets = frames[tables.ASSETS]
    known_assets = assets.selectExpr("asset_id", "true AS is_known")
    duplicate_expr = f"{_sum_or_zero_expr('n_rows - n_keys')} AS duplicate_key"
    orphan_expr = f"{_sum_or_zero_expr('IF(is_known, 0, n_rows)')} AS orphan"

    def count_violations(counts: DataFrame, *checks: str) -> DataFrame:
        return counts.join(known_assets, "asset_id", "left").selectExpr(
            *checks, orphan_expr
        )

    bar_counts = _count_keys_by_month(
        frames[tables.PRICES],
        tables.BAR_KEY,
        "count_if(close IS NULL OR adjusted_close IS NULL) AS n_null",
    )
    month_counts = aggregate(
        aggregate(monthly_returns, ["asset_id", "month"], "count(*) AS copies"),
        ["asset_id"],
        "sum(copies) AS n_rows",
        "count(*) AS n_keys",
        "bigint(months_between(max(month), min(month))) + 1 AS n_spanned",
    )
    orphan_assets = assets.join(frames[tables.EXCHANGES], "exchange_code", "left_anti")
    statement_counts = aggregate(
        frames[tables.STATEMENTS], ["asset_id"], "count(*) AS n_rows"
    )
    summaries = {
        tables.PRICES.name: count_violations(
            bar_counts, duplicate_expr, f"{_sum_or_zero_expr('n_null')} AS null_core"
        ),
        **{
            table.name: count_violations(
                _count_keys_by_month(frames[table], table.key or tables.BAR_KEY),
                duplicate_expr,
            )
            for table in (tables.STAGED_PRICES, tables.SPLITS, tables.DIVIDENDS)
        },
        tables.STATEMENTS.name: count_violations(statement_counts),
        tables.FX.name: _count_keys_by_month(
            frames[tables.FX], tables.FX.key
        ).selectExpr(duplicate_expr),
        tables.ASSETS.name: orphan_assets.selectExpr("count(*) AS orphan"),
        "monthly_returns": month_counts.selectExpr(
            duplicate_expr,
            f"{_sum_or_zero_expr('n_spanned - n_keys')} AS missing_month",
        ),
    }
    return union_all(
        as_metrics(summary, "check_name").selectExpr(
            "check_name", f"'{name}' AS table_name", "n AS n_violations"
        )
        for name, summary in summaries.items()
    )


def _count_keys_by_month(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Count rows and distinct keys by month. A bitmask counts distinct days without shuffling every key."""
    masks = build_day_masks(
        df,
        [name for name in key_cols if name != "date"],
        "count(*) AS n_rows",
        *agg_exprs,
    )
    return masks.selectExpr("*", "bit_count(days) AS n_keys")


def _sum_or_zero_expr(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"
