"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelwright import tables
from panelwright.plans import (
    acceptance,
    audits,
    builds,
    comparison,
    histories,
    identity,
    ingest,
    layers,
    prices,
    refresh,
    research,
    series,
    statements,
    universe,
    vintage,
)
from panelwright.queries.catalogue import QUERIES
from panelwright.session import build_session
from panelwright.settings import Anchors, DateRange, IdentityCase, load_settings
from panelwright.store import Store
from panelwright.streaming import bars, months, progress
from panelwright.streaming.inbox import Inbox

JOBS: tuple[Callable[..., Any], ...] = (
    ingest.land_files,
    ingest.record_manifest,
    universe.bootstrap_registry,
    universe.build_universe,
    histories.backfill_prices,
    histories.backfill_index_prices,
    histories.backfill_bond_prices,
    prices.merge_staged_prices,
    prices.bulk_update_prices,
    histories.load_splits,
    histories.load_dividends,
    histories.load_fundamentals,
    series.load_fx_rates,
    series.load_factors,
    series.load_macro,
    ingest.load_all_feeds,
    ingest.migrate_legacy_csv,
    universe.purge_exchanges,
    ingest.compact_table,
    layers.build_calendar,
    layers.clean_prices,
    layers.refresh_exchange,
    layers.clean_fx,
    layers.route_usd_rates,
    layers.build_panel,
    layers.score_quality,
    layers.screen_instruments,
    layers.screen_bars,
    layers.build_total_returns,
    layers.reconcile_returns,
    layers.diagnose_splits,
    layers.build_delisting_returns,
    layers.flag_return_tails,
    statements.build_fundamentals_timeline,
    statements.statements_known_on,
    identity.build_listings,
    identity.build_entities,
    identity.build_name_links,
    identity.link_entities,
    identity.build_companies,
    identity.build_entity_panel,
    identity.build_company_panel,
    builds.rebuild_database,
    refresh.refresh_database,
    builds.build_point_in_time_panel,
    vintage.build_from_vintage,
    comparison.record_fingerprints,
    comparison.diff_builds,
    comparison.preview_revisions,
    audits.database_status,
    audits.audit_store,
    acceptance.benchmark_suite,
    acceptance.acceptance_evidence,
    acceptance.check_identity_anchors,
    acceptance.build_cleaning_ledger,
    research.price_history,
    research.corporate_action_history,
    research.research_sample,
    research.factors_wide,
    research.classify_delistings,
    bars.stream_bulk_prices,
    bars.stream_clean_prices,
    months.stream_monthly_returns,
    progress.stream_load_progress,
)


def _date_range(text: str) -> DateRange:
    return DateRange(*map(date.fromisoformat, text.split("..")))


def _anchors(text: str) -> Anchors:
    asset_id, split_date, factor = text.rsplit(",", 2)
    return Anchors(asset_id, date.fromisoformat(split_date), float(factor))


def _manual_link(text: str) -> tuple[str, str]:
    predecessor_id, successor_id = text.split(",")
    return predecessor_id, successor_id


def _identity_case(text: str) -> IdentityCase:
    kind, asset_ids = text.split("=", 1)
    return IdentityCase(kind, tuple(asset_ids.split(",")), name=text)


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction}
# argparse settings for each job parameter. Unlisted parameters are parsed as strings.
_OPTIONS: dict[str, dict[str, Any]] = {
    "exchanges": {"nargs": "+", "help": "exchange codes (default: all)"},
    "asset_classes": {"nargs": "+"},
    "vintages": {"nargs": "+", "help": "download campaigns (default: all)"},
    "feeds": {"nargs": "+", "help": "feeds such as bulk_prices (default: all)"},
    "countries": {
        "nargs": "+",
        "help": "two-letter codes (default: all that have an exchange)",
    },
    "tier": {"type": int, "help": "the highest exchange tier to cover"},
    "registry": {
        "help": "a JSON or Parquet file of exchanges (default: the stored ones)"
    },
    "dates": {"type": _date_range, "metavar": "FIRST..LAST"},
    "resume": {
        **_BOOLEAN_OPTION,
        "help": "skip the instruments that are logged as done",
    },
    "after_arrival": {
        "type": int,
        "help": "use only responses that landed after this one",
    },
    "table": {
        "choices": sorted(table.name for table in tables.ALL_TABLES),
        "metavar": "NAME",
    },
    "confirm": {**_BOOLEAN_OPTION, "help": "really delete; otherwise only count"},
    "derived": {**_BOOLEAN_OPTION, "help": "count the derived tables too"},
    "enforce": {**_BOOLEAN_OPTION, "help": "exit with an error if a gate fails"},
    "settings": {"type": load_settings, "metavar": "FILE.toml"},
    "anchors": {
        "type": _anchors,
        "metavar": "ASSET_ID,DATE,FACTOR",
        "help": "a split that the build must show",
    },
    "cases": {
        "nargs": "+",
        "type": _identity_case,
        "metavar": "KIND=ASSET_ID,...",
        "help": "known identities",
    },
    "manual_links": {
        "nargs": "+",
        "type": _manual_link,
        "metavar": "ASSET_ID,ASSET_ID",
    },
    "baseline": {"help": "the store of the older build"},
    "run_id": {"help": "the id of a stopped run, to skip the stages that it finished"},
    "inbox": {"help": "the folder of Parquet files to read"},
    "lower": {"type": float},
    "upper": {"type": float},
    **dict.fromkeys(
        ("as_of", "day", "start", "first_month", "test_from"), _DATE_OPTION
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job in ``JOBS``, plus ``query``. Omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="panelwright", description="Build and check an equity research database."
    )
    parser.add_argument(
        "--store", required=True, help="the folder that holds the store"
    )
    parser.add_argument(
        "--seed",
        help="a read-only folder of <table>.parquet that the store's tables start as",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="N",
        help="print the first N rows of the result",
    )
    parser.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split(".")[0],
            description=description,
        )
        job_parser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            is_required = parameter.default is parameter.empty
            flag = f"--{name.replace('_', '-')}"
            job_parser.add_argument(
                flag,
                required=is_required,
                default=argparse.SUPPRESS,
                **_OPTIONS.get(name, {}),
            )
            if name == "inbox":
                job_parser.add_argument(
                    "--interval",
                    help="keep watching, such as '1 minute' (default: catch up and stop)",
                )
    query_parser = subparsers.add_parser(
        "query", help="Run one of the named queries on the store's folder"
    )
    query_parser.add_argument("query", choices=sorted(QUERIES), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if an acceptance check rejected the build, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    root, seed, show_limit, output_path = (
        options.pop(name) for name in ("store", "seed", "show", "output")
    )
    store = Store(spark, root, seed)
    try:
        result_df = (
            QUERIES[options["query"]](spark, root)
            if "query" in options
            else _run(store, **options)
        )
    except acceptance.BuildRejected as exc:
        print(exc.report.render())
        return 1
    if result_df is not None and output_path:
        result_df.write.parquet(output_path)
    if result_df is not None and (
        show_limit or ("query" in options and not output_path)
    ):
        result_df.show(show_limit or 20, truncate=False)
    return 0


def _run(store: Store, job: Callable[..., Any], **parameters: Any) -> DataFrame | None:
    if "inbox" in parameters:
        parameters["inbox"] = Inbox(
            parameters["inbox"], interval=parameters.pop("interval")
        )
    result = job(store, **parameters)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return None
    print(result.render())
    return result.rows
