"""Status and audit jobs for a store. Neither modifies any table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.operators import audit, coverage, panel, quality
from panelwright.plans.datasets import Datasets
from panelwright.plans.report import (
    Report,
    Section,
    save_report,
    save_section,
    save_sections,
)
from panelwright.session import run_concurrently, checkpoint_reliably
from panelwright.settings import Settings
from panelwright.store import Store


def database_status(store: Store, derived: bool = False) -> Report:
    """Report row counts for the source tables and, with ``derived``, for all other existing tables."""
    data = Datasets(store)
    existing_tables = filter(store.has, tables.ALL_TABLES) if derived else ()
    row_counts = _count_table_rows(data, (*tables.SOURCE_TABLES, *existing_tables))
    sections = save_sections(
        store,
        {"Tables": row_counts, "Universe": coverage.universe_summary(data.assets)},
    )
    return Report("database_status", sections[0].rows, sections=sections)


def audit_store(
    store: Store,
    exchanges: Sequence[str] | None = None,
    settings: Settings = Settings(),
) -> Report:
    """Audit prices, corporate actions and FX coverage, and save a report. The report rows contain the metrics."""
    data = Datasets(store, settings, exchanges, shared=["histories"])
    section_builders = {
        "Panel": lambda: panel.profile_panel(data.panel),
        "Quality scores": lambda: quality.summarise_quality_scores(data.quality_scores),
        "Tables": lambda: _count_table_rows(data, filter(store.has, tables.ALL_TABLES)),
        "Universe": lambda: coverage.universe_summary(data.assets),
        "Load attempts": lambda: coverage.load_coverage(data[tables.LOAD_LOG]),
        "Currencies": lambda: coverage.fx_coverage(data[tables.FX], data.assets),
        "Factors": lambda: coverage.factor_coverage(data[tables.FACTORS]),
    }

    def build_section(title: str) -> Section:
        return save_section(store, title, section_builders[title]())

    actions = {title: partial(build_section, title) for title in section_builders} | {
        "Metrics": partial(_compute_metrics, data)
    }
    *sections, metrics = run_concurrently(store.spark, actions).values()
    sections.append(save_section(store, "Metrics", metrics))

    issues = sorted(metrics.filter("is_issue AND metric <> 'issues'").collect())
    verdict = "FAIL" if issues else "PASS"
    issue_lines = (
        f"- {row.metric}: {row.n}, where at most {audit.ISSUE_LIMITS[row.metric]} pass"
        for row in issues
    )
    path = save_report(store, "Audit", sections, "\n".join([verdict, *issue_lines]))
    return Report(
        "audit_store",
        metrics,
        {"verdict": verdict, "issues": len(issues), "report": path},
    )


def _count_table_rows(
    data: Datasets, tables_to_count: Iterable[tables.Table]
) -> DataFrame:
    return coverage.count_table_rows(
        {table.name: data[table] for table in tables_to_count}
    )


def _compute_metrics(data: Datasets) -> DataFrame:
    splits = data[tables.SPLITS]
    dividends = data[tables.DIVIDENDS]
    return checkpoint_reliably(
        audit.compute_audit_metrics(
            audit.profile_raw_prices(data.prices, data.assets),
            data.histories,
            audit.profile_corporate_actions(
                splits, dividends, data.assets, data.settings.screens
            ),
            audit.find_missing_fx(data.assets, data[tables.FX]),
        )
    )
