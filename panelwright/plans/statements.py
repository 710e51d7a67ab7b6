"""Jobs for point-in-time financial statements, both as originally reported and as restated."""

from __future__ import annotations

from datetime import date

from panelwright import tables
from panelwright.functions.frames import aggregate
from panelwright.operators import restatements
from panelwright.plans.datasets import Datasets
from panelwright.plans.report import Report, save_sections, report_from_summary
from panelwright.settings import Settings
from panelwright.store import Store


def build_fundamentals_timeline(
    store: Store, settings: Settings = Settings()
) -> Report:
    """Write every version of each statement value and their point-in-time timeline, and report the timeline rows."""
    data = Datasets(store, settings, rebuilding=[tables.STATEMENT_OBSERVATIONS])
    observations = data.replace(
        tables.STATEMENT_OBSERVATIONS, data.statement_observations
    )
    timeline = restatements.fundamentals_timeline(observations.rows)
    written = data.replace(
        tables.STATEMENT_TIMELINE,
        timeline,
        tally={"restatements": "count_if(is_restatement)"},
    )
    restatement_counts = aggregate(
        written.rows.filter("is_restatement"),
        ["statement_type", "line_item"],
        "count(*) AS n",
    )
    counts = {"observations": observations.counts["rows"], **written.counts}
    return Report(
        "build_fundamentals_timeline",
        written.rows,
        counts,
        save_sections(store, {"Restated": restatement_counts}),
    )


def statements_known_on(
    store: Store, day: date, settings: Settings = Settings()
) -> Report:
    """Return all statements as of ``day``, so that a study can be reproduced without look-ahead bias."""
    snapshot = restatements.get_statements_asof(
        Datasets(store, settings).statement_observations, day
    )
    summary = snapshot.selectExpr(
        "count(*) AS n_values", "count_if(value <> first_reported) AS n_restated"
    )
    return report_from_summary("statements_known_on", snapshot, summary)
