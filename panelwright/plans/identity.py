"""Entity resolution jobs that assign permanent IDs. Each reuses the previous job's stored output, if available."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from panelwright import tables
from panelwright.operators import entity_panels, identity, name_links
from panelwright.plans.datasets import Datasets
from panelwright.plans.report import Report, save_sections
from panelwright.plans.stages import run_stages
from panelwright.session import run_concurrently
from panelwright.settings import Settings
from panelwright.store import Store

_IS_LOW_CONFIDENCE = f"confidence < {identity.ISIN_CONFIDENCE}D"


def build_listings(store: Store) -> Report:
    """Split each instrument's history into listing intervals."""
    datasets = Datasets(store)
    result = datasets.replace(
        tables.LISTINGS,
        identity.build_listing_intervals(
            datasets.bars, datasets.assets, datasets[tables.SYMBOL_HISTORY]
        ),
    )
    return Report("build_listings", result.rows, result.counts)


def build_entities(store: Store) -> Report:
    """Resolve listings into permanent securities and write the supporting links."""
    datasets = Datasets(store)
    matches = datasets.listing_matches
    writers = {
        "entities": lambda: datasets.replace(
            tables.ENTITIES,
            identity.resolve_entities(matches),
            tally={"entities": "count_if(listing_id = entity_id)"},
        ),
        "links": lambda: store.replace(
            tables.ENTITY_LINKS,
            identity.build_entity_links(matches),
            tally={"doubtful_links": f"count_if({_IS_LOW_CONFIDENCE})"},
        ),
    }
    entities, links = run_concurrently(store.spark, writers).values()
    details = {"Low-confidence links": links.rows.filter(_IS_LOW_CONFIDENCE)}
    return Report(
        "build_entities",
        entities.rows,
        {**links.counts, **entities.counts},
        save_sections(store, details),
    )


def build_name_links(
    store: Store,
    manual_links: Sequence[tuple[str, str]] = (),
    settings: Settings = Settings(),
) -> Report:
    """Write scored links between successive listings with similar names, plus manual links between instruments."""
    scored_links = name_links.score_name_links(
        Datasets(store).listings, manual_links, settings.links
    )
    is_low_confidence = f"confidence < {settings.links.trusted_confidence}D"
    metrics = {
        "manual": "count_if(match_method = 'manual')",
        "low_confidence": f"count_if({is_low_confidence})",
    }
    result = store.replace(tables.NAME_LINKS, scored_links, tally=metrics)
    sections = save_sections(
        store, {"Low-confidence links": result.rows.filter(is_low_confidence)}
    )
    return Report("build_name_links", result.rows, result.counts, sections)


def link_entities(
    store: Store,
    manual_links: Sequence[tuple[str, str]] = (),
    settings: Settings = Settings(),
) -> Report:
    """Score name links, merge securities connected by high-confidence or manual links, and write the mapping."""
    if not Datasets(store).is_stored(tables.LISTINGS):
        build_listings(store)
    links_report = build_name_links(store, manual_links, settings)
    datasets = Datasets(store)
    linked_entities = name_links.merge_linked_entities(
        datasets.listings, datasets.entities, links_report.rows, settings.links
    )
    metrics = {
        "merged": "count_if(entity_id <> linked_entity_id)",
        "contested": "count_if(is_contested)",
    }
    result = store.replace(tables.LINKED_ENTITIES, linked_entities, tally=metrics)
    return Report("link_entities", result.rows, result.counts, links_report.sections)


def build_companies(store: Store) -> Report:
    """Group each issuer's securities under a permanent company ID."""
    datasets = Datasets(store, rebuilding=[tables.COMPANIES])
    result = datasets.replace(
        tables.COMPANIES,
        datasets.companies,
        tally={"companies": "count_if(entity_id = company_id)"},
    )
    return Report("build_companies", result.rows, result.counts)


def build_entity_panel(
    store: Store, settings: Settings = Settings(), run_id: str | None = None
) -> Report:
    """Write listings, securities and companies, then the monthly panel per security. The report rows are the panel."""

    def write_panel() -> Report:
        datasets = Datasets(store, settings, rebuilding=[tables.ENTITY_PANEL])
        metrics = {
            "with_size": "count(mktcap_beg)",
            "with_delisting_return": "count(delisting_return)",
        }
        result = datasets.replace(
            tables.ENTITY_PANEL, datasets.entity_panel, tally=metrics
        )
        return Report("entity panel", result.rows, result.counts)

    stages = {
        "listings": partial(build_listings, store),
        "entities": partial(build_entities, store),
        "companies": partial(build_companies, store),
        "panel": write_panel,
    }
    stage_results = run_stages(store, "build_entity_panel", stages, run_id)
    return Report("build_entity_panel", store.read(tables.ENTITY_PANEL), stage_results)


def build_company_panel(store: Store, settings: Settings = Settings()) -> Report:
    """Aggregate share classes by issuer to get each company's monthly market cap, return and book-to-market ratio."""
    datasets = Datasets(store, settings, shared=["market_caps"])
    company_panel = entity_panels.aggregate_company_panel(
        datasets.entity_panel,
        datasets.market_caps,
        datasets[tables.STATEMENTS],
        settings.lags,
    )
    result = store.replace(
        tables.COMPANY_PANEL,
        company_panel,
        tally={"with_book_to_market": "count(book_to_market)"},
    )
    return Report("build_company_panel", result.rows, result.counts)
