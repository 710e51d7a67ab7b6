"""Builds pinned to one vintage (download run), so they stay reproducible after the vendor revises its data."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import cached_property, partial
from typing import Unpack

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import aggregate
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.text import literal
from panelwright.operators import provenance
from panelwright.plans import builds, ingest, prices
from panelwright.plans.report import Report, save_sections
from panelwright.plans.stages import run_stages
from panelwright.settings import Settings
from panelwright.store import Extras, Store, Written
from panelwright.tables import Table


class PinnedStore(Store):
    """A view of a store that hides responses later than ``vintage`` from loaders.

    Inserted rows record the ``arrival`` and ``vintage_id`` of their source response; see :func:`with_lineage_columns`.
    """

    def __init__(self, store: Store, vintage: str) -> None:
        super().__init__(store.spark, store.root.location)
        self.vintage = vintage

    def read(self, table: Table) -> DataFrame:
        rows = super().read(table)
        is_response_table = table in (tables.PAYLOADS, tables.MANIFEST)
        return (
            rows.filter(f"vintage_id <= {literal(self.vintage)}")
            if is_response_table
            else rows
        )

    def insert_new(
        self, table: Table, rows: DataFrame, **options: Unpack[Extras]
    ) -> Written:
        if "arrival" in rows.columns:
            rows = rows.join(
                self._campaigns.broadcast_if_few(self._campaigns.rows), "arrival"
            )
            options["keep"] = [*options.get("keep", ()), "arrival", "vintage_id"]
        return super().insert_new(table, rows, **options)

    @cached_property
    def _campaigns(self) -> CountedCheckpoint:
        return CountedCheckpoint(
            self.read(tables.PAYLOADS).selectExpr("arrival", "vintage_id")
        )


def with_lineage_columns(table: Table) -> Table:
    """Add source response columns to a raw table's schema. They are null for rows not inserted by a pinned build."""
    return replace(table, schema=f"{table.schema}, arrival bigint, vintage_id string")


def build_from_vintage(
    store: Store,
    vintage: str,
    settings: Settings = Settings(),
    run_id: str | None = None,
) -> Report:
    """Load and build the database using only responses from ``vintage`` or earlier.

    Existing rows are kept, so start from a store with no later responses loaded. Digests of the responses and the
    cleaned bars are recorded and compared with earlier builds of the same vintage; ``reproduced`` is None if there
    are no earlier builds. The report's rows are the cleaned bars, each with its source response.
    """
    if (
        not store.read(tables.BUILD_DIGESTS)
        .filter(f"vintage_id > {literal(vintage)}")
        .isEmpty()
    ):
        raise ValueError(
            f"This store was built from a campaign after {vintage}. Use a new one with the same seed."
        )
    pinned_store = PinnedStore(store, vintage)
    run_id = run_id or uuid.uuid4().hex
    build_id = f"{vintage}-{run_id}"
    stages = {
        "manifest": partial(ingest.record_manifest, pinned_store),
        "feeds": partial(
            ingest.load_all_feeds, pinned_store, as_of=settings.as_of, run_id=build_id
        ),
        "daily_files": partial(prices.bulk_update_prices, pinned_store),
        "database": partial(builds.rebuild_database, pinned_store, settings, build_id),
    }
    stage_results = run_stages(store, f"build_from_vintage/{vintage}", stages, run_id)

    cleaned_bars = pinned_store.read(tables.CLEAN_PRICES)
    manifest = pinned_store.read(tables.MANIFEST)
    id_columns = f"{literal(build_id)} AS run_id", f"{literal(vintage)} AS vintage_id"
    store.upsert(
        tables.BUILD_DIGESTS,
        provenance.compute_build_digests(manifest, cleaned_bars).selectExpr(
            "*", *id_columns
        ),
    )
    digests = store.read(tables.BUILD_DIGESTS).filter(
        f"vintage_id = {literal(vintage)}"
    )
    n_builds = digests.select("run_id").distinct().count()
    digests_match_expr = (
        f"min(digest) = max(digest) AND count(*) = {n_builds} AS agrees"
    )
    sections = save_sections(
        store, {"Digests": aggregate(digests, ["subject"], digests_match_expr)}
    )
    reproduced = (
        sections[0].rows.filter("NOT agrees").isEmpty() if n_builds > 1 else None
    )

    lineage = (
        pinned_store.read(with_lineage_columns(tables.PRICES))
        .selectExpr(*tables.BAR_KEY, "arrival")
        .join(manifest, "arrival")
    )
    rows = cleaned_bars.join(lineage, list(tables.BAR_KEY), "left").selectExpr(
        *cleaned_bars.columns, "arrival", "vintage_id", "response_sha256"
    )
    return Report(
        "build_from_vintage",
        rows,
        {"vintage": vintage, "reproduced": reproduced, **stage_results},
        sections,
    )
