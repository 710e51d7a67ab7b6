"""The two full build pipelines. Neither modifies the raw tables, and both can be resumed with the same ``run_id``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import aggregate, as_metrics, union_all
from panelwright.operators import calendars, cleaning, point_in_time, risk, screens
from panelwright.operators.universe import join_instruments
from panelwright.plans import layers
from panelwright.plans.audits import audit_store
from panelwright.plans.datasets import Datasets
from panelwright.plans.report import Report, save_sections
from panelwright.plans.stages import run_stages
from panelwright.settings import Settings
from panelwright.store import Store


def rebuild_database(
    store: Store, settings: Settings = Settings(), run_id: str | None = None
) -> Report:
    """Rebuild the calendar, cleaned layer, panel and quality scores from the raw tables, then audit the result.

    The report rows summarise the output tables by exchange.
    """
    stages = {
        "calendar": partial(layers.build_calendar, store),
        "prices": partial(layers.clean_prices, store, settings=settings),
        "rates": partial(layers.clean_fx, store),
        "panel": partial(layers.build_panel, store, settings=settings),
        "scores": partial(layers.score_quality, store, settings=settings),
        "audit": partial(audit_store, store, settings=settings),
    }
    stage_results = run_stages(store, "rebuild_database", stages, run_id)
    sections = save_sections(
        store, {"Exchanges": _summarise_build_by_exchange(Datasets(store))}
    )
    return Report("rebuild_database", sections[0].rows, stage_results, sections)


def build_point_in_time_panel(
    store: Store, settings: Settings = Settings(), run_id: str | None = None
) -> Report:
    """Build a common equity panel free of look-ahead and survivorship bias. The report rows contain the panel."""
    stages = {
        "screen": partial(layers.screen_instruments, store),
        "total_return_and_clean": partial(_build_daily_layer, store, settings),
        "delisting": partial(layers.build_delisting_returns, store, settings),
        "panel": partial(_build_equity_panel, store, settings),
        "factor_alignment": partial(_align_market_factor, store, settings),
    }
    stage_results = run_stages(store, "build_point_in_time_panel", stages, run_id)
    data = Datasets(store, settings)
    sections = save_sections(
        store, {"Rows removed or flagged by each rule": _compute_rule_impact(data)}
    )
    return Report(
        "build_point_in_time_panel",
        data[tables.POINT_IN_TIME_PANEL],
        stage_results,
        sections,
    )


def _build_daily_layer(store: Store, settings: Settings) -> Report:
    """Run total returns, cleaning and screens with one shuffle and one write, as they use the same sorted bars."""
    data = Datasets(store, settings, rebuilding=[tables.CLEAN_PRICES])
    bars = join_instruments(data.bars_with_total_returns, data.assets, "exchange_code")
    cleaned = cleaning.with_daily_returns(bars, settings.screens)
    screened = screens.with_screen_flags(
        cleaned, data[tables.EXCHANGES], settings.screens
    )
    write_result = data.replace(
        tables.DAILY_LAYER, screened, tally=screens.SCREEN_COUNTS
    )
    return Report("daily layer", write_result.rows, write_result.counts)


def _build_equity_panel(store: Store, settings: Settings) -> Report:
    data = Datasets(store, settings, rebuilding=[tables.CLEAN_FX])
    common_equity = data[tables.ASSET_SCREENS].filter("is_common_equity")
    daily = data[tables.DAILY_LAYER]
    betas = risk.monthly_betas(
        daily.join(common_equity, "asset_id", "left_semi"),
        data.regions,
        data.market_series,
        settings.betas,
    )
    equity_panel = point_in_time.assemble_equity_panel(
        data.sized_months, common_equity, betas, data.delisting_returns, daily
    )
    write_result = store.replace(
        tables.EQUITY_PANEL,
        equity_panel,
        tally={"in_clean_view": "count_if(in_clean_view)"},
    )
    return Report("equity panel", write_result.rows, write_result.counts)


def _align_market_factor(store: Store, settings: Settings) -> Report:
    aligned = point_in_time.with_market_factor(
        store.read(tables.EQUITY_PANEL),
        store.read(tables.FACTORS),
        store.read(tables.EXCHANGES),
        settings.lags,
    )
    write_result = store.replace(
        tables.POINT_IN_TIME_PANEL, aligned, tally={"with_factor": "count(mkt_rf)"}
    )
    return Report("factor alignment", write_result.rows, write_result.counts)


def _compute_rule_impact(data: Datasets) -> DataFrame:
    """Count the bars, instruments and months that each rule flags or excludes from the panel."""
    bars = data.prices.join(
        data.assets.selectExpr("asset_id", "true AS is_known"), "asset_id", "left"
    )
    summaries = (
        bars.selectExpr(
            "count_if(is_known IS NULL) AS bars_of_unknown_instruments",
            f"count_if(is_known AND ({cleaning.IS_VALID_BAR}) IS NOT TRUE) AS bars_with_impossible_prices",
        ),
        data[tables.DAILY_LAYER].selectExpr(
            "count_if(NOT is_priced) AS bars_with_placeholder_closes",
            *(
                f"{count_expr} AS bars_flagged_{name}"
                for name, count_expr in screens.SCREEN_COUNTS.items()
            ),
        ),
        data[tables.ASSET_SCREENS].selectExpr(
            "count_if(NOT type_ok) AS instruments_of_other_types",
            "count_if(type_ok AND NOT is_common_equity) AS instruments_with_telltale_names",
        ),
        data[tables.POINT_IN_TIME_PANEL].selectExpr(
            "count_if(delisting_flag = 'imputed') AS months_with_imputed_delisting",
            "count_if(NOT in_clean_view) AS months_outside_clean_view",
        ),
    )
    return union_all(as_metrics(summary, "rule") for summary in summaries)


def _summarise_build_by_exchange(data: Datasets) -> DataFrame:
    key_cols = ["exchange_code"]
    scores = join_instruments(data[tables.QUALITY_SCORES], data.assets, "exchange_code")
    summary = data.assets.selectExpr(*key_cols).distinct()
    for stats in (
        calendars.summarise_calendars(data[tables.CALENDAR]),
        aggregate(data[tables.CLEAN_PRICES], key_cols, "count(*) AS clean_rows"),
        aggregate(
            data[tables.PANEL],
            key_cols,
            "count(*) AS panel_rows",
            "count(beta_local) AS beta_rows",
            "avg(return_local) AS mean_return",
            "avg(beta_local) AS mean_beta",
        ),
        aggregate(scores, key_cols, "count(*) AS score_rows"),
    ):
        summary = summary.join(stats, key_cols, "left")
    count_cols = (
        "calendar_days",
        "trading_days",
        "clean_rows",
        "panel_rows",
        "beta_rows",
        "score_rows",
    )
    return summary.selectExpr(
        *key_cols,
        *(f"coalesce({c}, 0) AS {c}" for c in count_cols),
        "mean_return",
        "mean_beta",
    )
