"""Job reports, and helpers to render and save them."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from panelwright.session import run_concurrently
from panelwright.store import Store

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 100


@dataclass(frozen=True)
class Section:
    """A table in a report. ``rows`` is the full saved data and ``text`` is a preview with the output path."""

    title: str
    rows: DataFrame
    text: str


@dataclass(frozen=True)
class Report:
    """The result of a job, logged on creation.

    ``rows`` is the main output, read back from what the job wrote. ``counts`` holds metrics collected during the run.
    """

    job: str
    rows: DataFrame
    counts: Mapping[str, Any] = field(default_factory=dict)
    sections: Sequence[Section] = ()

    def __post_init__(self) -> None:
        logger.info(self.summary)

    @property
    def headline(self) -> str:
        return f"{self.job}: {', '.join(f'{name}={value}' for name, value in self.counts.items()) or 'done'}"

    @property
    def summary(self) -> str:
        return "\n\n".join(
            [self.headline, *(section.text for section in self.sections)]
        )

    @property
    def details(self) -> dict[str, DataFrame]:
        return {section.title: section.rows for section in self.sections}

    def render(self) -> str:
        """Render the counts and sections as Markdown."""
        counts = "".join(f"\n- {name}: {value}" for name, value in self.counts.items())
        return "\n\n".join(
            [f"# {self.job}{counts}", *(section.text for section in self.sections)]
        )


def save_section(store: Store, title: str, rows: DataFrame) -> Section:
    """Write ``rows`` as Parquet to the store's reports directory and return a section that previews them."""
    path = store.root.path(_generate_report_name(title))
    rows.write.parquet(path)
    saved = store.spark.read.schema(rows.schema).parquet(path)
    preview = saved.orderBy(*range(1, len(rows.columns) + 1)).take(PREVIEW_ROWS)
    row_count = len(preview) if len(preview) < PREVIEW_ROWS else saved.count()
    return Section(
        title,
        saved,
        f"{_render_markdown_table(title, rows.columns, preview)}\n\nAll {row_count} rows are in {path}",
    )


def save_sections(store: Store, details: Mapping[str, DataFrame]) -> list[Section]:
    tasks = {
        title: partial(save_section, store, title, rows)
        for title, rows in details.items()
    }
    return list(run_concurrently(store.spark, tasks).values())


def report_from_summary(job: str, rows: DataFrame, summary: DataFrame) -> Report:
    """Build the report for a read-only job, using the single row of ``summary`` as its counts."""
    summary_row = summary.first()
    section = Section(
        "Summary",
        summary,
        _render_markdown_table("Summary", summary.columns, [summary_row]),
    )
    return Report(job, rows, summary_row.asDict(), [section])


def save_report(
    store: Store, title: str, sections: Sequence[Section], verdict: str
) -> str:
    """Write the sections, followed by the verdict, to a Markdown report in the store and return its path."""
    text = (
        "\n\n".join(
            [
                f"# {title}",
                *(section.text for section in sections),
                "## Verdict",
                verdict,
            ]
        )
        + "\n"
    )
    return store.root.publish_text(f"{_generate_report_name(title)}.md", text)


def _generate_report_name(title: str) -> str:
    return f"reports/{re.sub('[^a-z]+', '-', title.lower())}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _render_markdown_table(
    title: str, columns: Sequence[str], rows: Sequence[Sequence[Any]]
) -> str:
    lines = [columns, ["---"] * len(columns), *(map(_format_cell, row) for row in rows)]
    return "\n".join(
        [f"## {title}", "", *(f"| {' | '.join(cells)} |" for cells in lines)]
    )


def _format_cell(value: Any) -> str:
    if value is None:
        return ""
    return (
        f"{value:.6g}" if isinstance(value, float) else str(value).replace("|", r"\|")
    )
