"""Rolling volatility, correlation and beta with shrinkage, following Frazzini and Pedersen (2014).

Volatility uses daily returns over one year. Correlation uses overlapping three-day log returns over five
years to account for non-synchronous trading. Window lengths count an instrument's bars on dates that have a
market return. The bars are shuffled and sorted once, by instrument. The market series is joined within those
partitions, and both rolling windows are computed in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwright.conventions import ALL_ROWS_FRAME, MONTH_EXPR, WORLD_REGION
from panelwright.functions.frames import aggregate
from panelwright.functions.joins import hint_shuffle_hash, broadcast_if_small
from panelwright.functions.rolling import with_trailing_moments
from panelwright.functions.tasks import repartition_if_large
from panelwright.functions.text import literal
from panelwright.operators.cleaning import daily_growth_expr
from panelwright.operators.factors import filter_fama_french, preferred_factor_exprs
from panelwright.settings import BetaSettings

BETA_COLUMNS = (
    "beta_local",
    "beta_local_ts",
    "sigma_i",
    "sigma_m",
    "rho_im",
    "n_daily",
    "n_3day",
)

_WORLD = literal(WORLD_REGION)
_INSTRUMENT_KEYS = ("asset_id",)
# About one task per region. The series are so small that Spark would otherwise compute all their windows in one task.
_MARKET_TASKS = 8


def resolve_market_regions(factors: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Map each factor region in use to the ``market_region`` that supplies its daily market return."""
    used_regions = exchanges.selectExpr(
        "factor_region AS region", "true AS is_used", "false AS has_market"
    )
    published_regions = filter_fama_french(factors, "daily", ["mkt_rf"]).selectExpr(
        "region", f"region = {_WORLD} AS is_used", "true AS has_market"
    )
    regions = aggregate(
        used_regions.unionByName(published_regions),
        ["region"],
        "bool_or(is_used) AS is_used",
        "bool_or(has_market) AS has_market",
    )
    return regions.filter("is_used AND region IS NOT NULL").selectExpr(
        "region", f"IF(has_market, region, {_WORLD}) AS market_region"
    )


def market_series(
    factors: DataFrame, exchanges: DataFrame, settings: BetaSettings = BetaSettings()
) -> DataFrame:
    """Return each region's daily market and risk-free returns, with rolling market statistics.

    A region without its own market return falls back to the world market, but never to the world risk-free rate.
    """
    daily_factors = filter_fama_french(
        factors, "daily", ["mkt_rf", "rf"]
    ).withColumnRenamed("region", "publisher")
    factor_sources = resolve_market_regions(factors, exchanges).selectExpr(
        "region",
        "market_region <> region AS borrowed",
        "stack(2, 'mkt_rf', market_region, 'rf', region) AS (factor_name, publisher)",
    )
    regional_factors = daily_factors.join(
        broadcast_if_small(factor_sources), ["factor_name", "publisher"]
    ).repartition(_MARKET_TASKS, "region")
    daily_market = aggregate(
        regional_factors,
        ["region", "borrowed", "date"],
        *preferred_factor_exprs(["mkt_rf", "rf"]),
    )
    date_window = "PARTITION BY region ORDER BY date"
    volatility_window = f"OVER ({date_window} ROWS {settings.vol_window - 1} PRECEDING)"
    return daily_market.filter("mkt_rf IS NOT NULL").selectExpr(
        "region",
        "date",
        "mkt_rf",
        "coalesce(rf, 0) AS rf",
        "borrowed",
        f"{_three_day_sum_expr('log1p(mkt_rf + coalesce(rf, 0))', date_window)} AS r3_mkt",
        f"IF(row_number() OVER ({date_window}) >= {settings.vol_min_obs}, stddev_samp(mkt_rf) {volatility_window}, NULL) AS sigma_m",
    )


def join_market_returns(
    returns: DataFrame,
    regions: DataFrame | None,
    market: DataFrame,
    min_bars: int,
    series_keys: Sequence[str] = _INSTRUMENT_KEYS,
) -> DataFrame:
    """Join daily returns to the market series, keeping instruments with at least ``min_bars`` matched bars.

    ``regions`` maps ``asset_id`` to ``region``; pass ``None`` if ``returns`` already has that column.
    ``series_keys`` are the columns that identify a return series.
    """
    has_min_bars = f"n_bars >= {min_bars:d}"
    date_window = _date_window_spec(series_keys)
    # The joins can only drop bars, so filter out histories that are already too short before joining.
    bars = returns.selectExpr(
        "*", f"count(*) OVER ({date_window} {ALL_ROWS_FRAME}) AS n_bars"
    ).filter(has_min_bars)
    if regions is not None:
        bars = bars.join(
            hint_shuffle_hash(regions.selectExpr("asset_id", "region")), "asset_id"
        )
    joined = bars.join(broadcast_if_small(market), ["region", "date"])
    joined = joined.selectExpr("*", "log1p(daily_return) AS log_growth").selectExpr(
        *series_keys,
        "date",
        "daily_return - rf AS ret_excess",
        f"{_three_day_sum_expr('log_growth', date_window)} AS r3_stock",
        "r3_mkt",
        "sigma_m",
        f"count(*) OVER ({date_window} {ALL_ROWS_FRAME}) AS n_bars",
    )
    return joined.filter(has_min_bars).drop("n_bars")


def with_rolling_statistics(
    joined_returns: DataFrame,
    settings: BetaSettings = BetaSettings(),
    series_keys: Sequence[str] = _INSTRUMENT_KEYS,
) -> DataFrame:
    """Add volatility ``sigma_i`` and market correlation ``rho_im`` to the output of :func:`join_market_returns`.

    ``n_daily`` and ``n_3day`` count the instrument's returns in the two windows. Values are not annualised.
    """
    pairs = joined_returns.selectExpr(
        "*",
        "IF(r3_mkt IS NULL, NULL, r3_stock) AS x",
        "IF(r3_stock IS NULL, NULL, r3_mkt) AS y",
    )
    counts = {"n_daily": "ret_excess", "n_3day": "r3_stock", "n_pairs": "x"}
    moments = {
        "rr": ("ret_excess", "ret_excess"),
        "xx": ("x", "x"),
        "yy": ("y", "y"),
        "xy": ("x", "y"),
    }
    window_sizes = {
        name: settings.vol_window if name in ("n_daily", "rr") else settings.corr_window
        for name in counts | moments
    }
    return with_trailing_moments(
        pairs.drop("r3_mkt"),
        ", ".join(series_keys),
        "date",
        window_sizes,
        counts,
        moments,
    ).selectExpr(
        *(name for name in joined_returns.columns if name != "r3_mkt"),
        "int(n_daily) AS n_daily",
        f"IF(n_daily >= {settings.vol_min_obs}, sqrt(rr / (n_daily - 1)), NULL) AS sigma_i",
        "int(n_3day) AS n_3day",
        f"IF(n_pairs >= {settings.corr_min_obs}, try_divide(xy, sqrt(xx) * sqrt(yy)), NULL) AS rho_im",
    )


def monthly_betas(
    returns: DataFrame,
    regions: DataFrame | None,
    market: DataFrame,
    settings: BetaSettings = BetaSettings(),
    series_keys: Sequence[str] = _INSTRUMENT_KEYS,
) -> DataFrame:
    """Return the last non-null beta and beta components per month, dropping months without a beta."""
    joined_returns = join_market_returns(
        returns,
        regions,
        market,
        max(settings.vol_min_obs, settings.corr_min_obs),
        series_keys,
    )
    weighted_prior = (1 - settings.shrinkage_weight) * settings.beta_prior
    daily_betas = with_rolling_statistics(
        joined_returns, settings, series_keys
    ).selectExpr(
        "*",
        "try_divide(rho_im * sigma_i, sigma_m) AS beta_local_ts",
        f"{settings.shrinkage_weight}D * beta_local_ts + {weighted_prior}D AS beta_local",
    )
    last_non_null_exprs = (
        f"max_by({name}, IF({name} IS NULL, NULL, date)) AS {name}"
        for name in BETA_COLUMNS
    )
    return aggregate(
        daily_betas, [*series_keys, MONTH_EXPR], *last_non_null_exprs
    ).filter("beta_local IS NOT NULL")


def global_betas(
    bars: DataFrame,
    regions: DataFrame,
    market: DataFrame,
    settings: BetaSettings = BetaSettings(),
) -> DataFrame:
    """Compute local-currency betas against both the world market and the regional market.

    The valid ``bars`` are duplicated per market after the shuffle and before the sort, so both betas share one
    shuffle, one sort and one pass. An instrument in the world region has only one series.
    """
    asset_markets = regions.selectExpr(
        "asset_id",
        f"posexplode(array_distinct(array(region, {_WORLD}))) AS (n, region)",
    )
    asset_markets = asset_markets.selectExpr(
        "asset_id", "region", "n = 0 AS is_home", f"region = {_WORLD} AS is_world"
    )
    series_keys = ["asset_id", "is_home", "is_world"]
    closes = repartition_if_large(
        bars.select("asset_id", "date", "adjusted_close"), "asset_id"
    )
    closes_by_market = closes.join(hint_shuffle_hash(asset_markets), "asset_id")
    returns = closes_by_market.selectExpr(
        *series_keys,
        "region",
        "date",
        f"{daily_growth_expr(_date_window_spec(series_keys))} - 1 AS daily_return",
    )
    column_by_alias = {
        "beta_global": "beta_local",
        "beta_global_ts": "beta_local_ts",
        "rho_global": "rho_im",
    }
    pivoted = aggregate(
        monthly_betas(returns, None, market, settings, series_keys),
        ["asset_id", "month"],
        *(
            f"max({column}) FILTER (WHERE is_world) AS {alias}"
            for alias, column in column_by_alias.items()
        ),
        "max(beta_local) FILTER (WHERE is_home) AS beta_local",
    )
    return pivoted.filter("beta_global IS NOT NULL")


def _date_window_spec(series_keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(series_keys)} ORDER BY date"


def _three_day_sum_expr(value: str, window: str) -> str:
    return (
        f"lag({value}, 2) OVER ({window}) + lag({value}, 1) OVER ({window}) + {value}"
    )
