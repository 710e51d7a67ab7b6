"""Acceptance checks that determine whether a build can be published."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.functions.frames import aggregate, create_single_row_df, union_all
from panelwright.functions.text import literal, literals
from panelwright.operators import (
    audit,
    delisting,
    evidence,
    gates,
    identity,
    ledger,
    portfolios,
    screens,
    total_return,
)
from panelwright.operators.universe import join_instruments
from panelwright.plans.datasets import Datasets
from panelwright.plans.report import (
    Report,
    Section,
    save_report,
    save_section,
    save_sections,
)
from panelwright.session import run_concurrently, checkpoint_reliably
from panelwright.settings import Anchors, IdentityCase, Settings
from panelwright.sources import legacy
from panelwright.store import Store

logger = logging.getLogger(__name__)

_GATE_RESULT_AGGS = (
    "count(passed) AS n_checked",
    "count_if(NOT passed) AS n_failed",
    "bool_and(passed) IS TRUE AS passed",
)


class BuildRejected(Exception):
    """Raised when an acceptance gate fails. ``report`` contains the result of every gate."""

    def __init__(self, report: Report) -> None:
        super().__init__(report.headline)
        self.report = report


class GateEvaluationError(BuildRejected):
    """Raised when a gate cannot be evaluated. Its findings are missing from ``report``."""


def benchmark_suite(
    store: Store,
    anchors: Anchors,
    settings: Settings = Settings(),
    enforce: bool = True,
) -> Report:
    """Run every acceptance gate and report whether the build can be published.

    Stores the rows checked by each gate as evidence and saves a validation report. A gate also fails if it
    checks no rows or raises a Spark error. With ``enforce``, any failure then raises
    :class:`BuildRejected`. The report rows contain the per-gate and overall results.
    """
    spark = store.spark
    checks = _build_checks(Datasets(store, settings, shared=["equity_months"]), anchors)
    evidence_by_gate = run_concurrently(
        spark,
        {
            gate: partial(_run_check, spark, gate, check)
            for gate, check in checks.items()
        },
    )
    evidence_df = store.replace(
        tables.GATE_EVIDENCE, union_all(evidence_by_gate.values())
    ).rows

    per_gate = checkpoint_reliably(_summarise_gate_results(evidence_df, checks))
    summary = per_gate.unionByName(
        per_gate.selectExpr("'all' AS gate", *_GATE_RESULT_AGGS)
    )
    failed = sorted(row.gate for row in per_gate.filter("NOT passed").collect())

    examples = aggregate(
        evidence_df.filter("NOT passed"),
        ["gate"],
        "count(*) AS n_failed",
        "min(evidence) AS example",
    )
    sections = save_sections(
        store,
        {
            "Gates": summary,
            f"Evidence (in full in {tables.GATE_EVIDENCE.name})": examples,
        },
    )
    path = save_report(store, "Validation", sections, _format_verdict(failed))
    report = Report(
        "benchmark_suite",
        summary,
        {"failed_gates": failed, "report": path},
        sections[:1],
    )
    if failed and enforce:
        raise BuildRejected(report)
    return report


def acceptance_evidence(store: Store, settings: Settings = Settings()) -> Report:
    """Check signals, delisting bias, every split and survivorship, and save all findings in a validation report.

    A gate passes if it has rows and all of them pass. If a gate raises a Spark error, the others finish and the
    report is saved before :class:`GateEvaluationError` is raised. No tables are modified. The report rows contain
    every gate's findings.
    """
    data = Datasets(store, settings, shared=["equity_months"])
    appendices = []
    errors = []

    def check_signals() -> DataFrame:
        spreads = portfolios.compute_signal_returns(
            data.equity_months, data[tables.STATEMENTS], settings.lags
        )
        return evidence.check_signal_replication(
            portfolios.evaluate_signal_replication(spreads, data[tables.FACTORS]),
            settings.gates,
        )

    def check_delisting_bias() -> DataFrame:
        final_returns = delisting.delisting_returns(
            data.assets, data.equity_months, settings.delisting
        )
        bias = delisting.delisting_bias(data.equity_months, final_returns)
        appendices.append(save_section(store, "Delisting bias by size", bias))
        return evidence.check_small_cap_delisting_bias(appendices[0].rows)

    def run_gate(gate: str, check: Callable[[], DataFrame]) -> Section:
        try:
            return save_section(
                store, gate, check().selectExpr(f"'{gate}' AS gate", "*")
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.exception("The gate %s could not be evaluated.", gate)
            errors.append(error)
            error_exprs = (
                f"'{gate}' AS gate",
                "'error' AS subject",
                "double(NULL) AS observed",
                "false AS passed",
            )
            return save_section(
                store, gate, create_single_row_df(store.spark, *error_exprs)
            )

    checks = {
        "signals": check_signals,
        "delisting_bias": check_delisting_bias,
        "split_anchors": lambda: evidence.splits_leave_no_jump(
            data.total_returns, settings.gates
        ),
        "survivorship": lambda: evidence.check_delisted_coverage(
            data.bars, data.assets
        ),
    }
    sections = run_concurrently(
        store.spark,
        {gate: partial(run_gate, gate, check) for gate, check in checks.items()},
    ).values()
    findings = union_all(section.rows for section in sections)
    summary = save_section(store, "Gates", _summarise_gate_results(findings, checks))
    failed = sorted(row.gate for row in summary.rows.filter("NOT passed").collect())
    path = save_report(
        store, "Validation", [summary, *sections, *appendices], _format_verdict(failed)
    )
    report = Report(
        "acceptance_evidence",
        findings,
        {"failed_gates": failed, "report": path},
        [summary, *appendices],
    )
    if errors:
        raise GateEvaluationError(report) from errors[0]
    return report


def check_identity_anchors(
    store: Store, cases: Sequence[IdentityCase], enforce: bool = True
) -> Report:
    """Test identity resolution on reference cases, and save each result with its listings in a validation report.

    No tables are modified. With ``enforce``, a failed case raises :class:`BuildRejected` after the report
    is saved. The report rows contain the result of each case.
    """
    listings = save_section(
        store, "Listings", _get_anchor_listings(Datasets(store), cases)
    )
    results = save_section(
        store, "Identity anchors", identity.check_anchor_cases(listings.rows)
    )
    failed = sorted(row.anchor for row in results.rows.filter("NOT passed").collect())
    path = save_report(
        store, "Validation", [results, listings], _format_verdict(failed)
    )
    report = Report(
        "check_identity_anchors",
        results.rows,
        {"failed": failed, "report": path},
        [results, listings],
    )
    if failed and enforce:
        raise BuildRejected(report)
    return report


def build_cleaning_ledger(store: Store, settings: Settings = Settings()) -> Report:
    """Record the cleaning rule for each raw bar that is removed or has no usable return, and report the counts.

    Raises :class:`BuildRejected` after saving if the cleaned and removed counts do not sum to the raw count.
    """
    data = Datasets(store, settings, rebuilding=[tables.CLEAN_PRICES])
    screened = screens.with_screen_flags(
        data.clean_prices, data[tables.EXCHANGES], settings.screens
    )
    entries = ledger.cleaning_ledger(data.prices, data.assets, screened)
    write_result = store.replace(
        tables.CLEANING_LEDGER,
        entries,
        tally={"removed": "count_if(outcome = 'removed')"},
    )
    counts = write_result.counts | run_concurrently(
        store.spark, {"raw": data.prices.count, "cleaned": data.clean_prices.count}
    )
    counts_match = counts["cleaned"] + counts["removed"] == counts["raw"]
    by_rule = aggregate(
        write_result.rows, ["exchange_code", "rule", "outcome"], "count(*) AS n_bars"
    )
    sections = save_sections(store, {"Bars per exchange and rule": by_rule})
    count_summary = (
        "{cleaned} cleaned and {removed} removed bars, of {raw} raw ones".format(
            **counts
        )
    )
    path = save_report(
        store,
        "Validation",
        sections,
        f"{'PASS' if counts_match else 'FAIL'}: {count_summary}",
    )
    report = Report(
        "build_cleaning_ledger", write_result.rows, {**counts, "report": path}, sections
    )
    if not counts_match:
        raise BuildRejected(report)
    return report


def integrity_checks(data: Datasets) -> DataFrame:
    """Count key violations, orphan rows and gaps across the store."""
    return audit.integrity_checks(
        {table: data[table] for table in audit.CHECKED_TABLES}, data.monthly_returns
    )


def extract_crosscheck(data: Datasets) -> DataFrame:
    """Compare the returns of known instruments with those in the independently sourced legacy price files."""
    legacy_prices = join_instruments(
        legacy.read_prices(legacy.make_payload_export_reader(data[tables.PAYLOADS])),
        data.assets,
    )
    return gates.compare_with_benchmark(legacy_prices, data.bars, data.settings.gates)


def _get_anchor_listings(data: Datasets, cases: Sequence[IdentityCase]) -> DataFrame:
    return identity.get_anchor_listings(
        data.listings, data.entities, data.companies, cases
    )


def _build_checks(
    data: Datasets, anchors: Anchors
) -> dict[str, Callable[[], DataFrame]]:
    settings = data.settings
    thresholds = data.settings.gates
    factors = data[tables.FACTORS]

    def check_table_integrity() -> DataFrame:
        violation_counts = integrity_checks(data).filter(
            f"table_name <> '{tables.STAGED_PRICES.name}'"
        )
        return violation_counts.selectExpr("*", "n_violations = 0 AS passed")

    def check_identity_rules() -> DataFrame:
        return identity.count_identity_violations(
            data.listings, data.entities
        ).selectExpr("*", "n = 0 AS passed")

    def check_identity_cases() -> DataFrame:
        return identity.check_anchor_cases(
            _get_anchor_listings(data, anchors.identity_cases)
        )

    def check_factor_replication() -> DataFrame:
        statements = data[tables.STATEMENTS]
        replication = portfolios.compute_factor_replication(
            data.equity_months, statements, factors, settings.lags, thresholds
        )
        return replication.selectExpr("factor_name", "correlation", "passed").distinct()

    return {
        "integrity": check_table_integrity,
        "identity": check_identity_rules,
        **(
            {"identity_anchors": check_identity_cases} if anchors.identity_cases else {}
        ),
        "completeness": lambda: gates.coverage_gates(
            data.bars, data.assets, data[tables.EXCHANGES], thresholds
        ),
        "breadth": lambda: gates.breadth_gates(
            data.bars, data.assets, data.calendar, settings.screens, thresholds
        ),
        "anchors": lambda: gates.check_anchor_events(
            data.total_returns, factors, data.market_lead_lag, anchors, thresholds
        ),
        "vendor_returns": lambda: total_return.reconcile_returns(
            data.total_returns, thresholds
        ),
        "independent_extract": partial(extract_crosscheck, data),
        "factors": check_factor_replication,
    }


def _run_check(
    spark: SparkSession, gate: str, check: Callable[[], DataFrame]
) -> DataFrame:
    try:
        return checkpoint_reliably(
            check().selectExpr(
                f"'{gate}' AS gate", "passed", "to_json(struct(*)) AS evidence"
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        logger.exception("The gate %s could not be evaluated.", gate)
        reason = literal(str(error).splitlines()[0])
        return create_single_row_df(
            spark, f"'{gate}' AS gate", "false AS passed", f"{reason} AS evidence"
        )


def _summarise_gate_results(results: DataFrame, gate_names: Iterable[str]) -> DataFrame:
    """Return one summary row per gate, including gates that checked no rows."""
    expected_gates = create_single_row_df(
        results.sparkSession, f"explode(array({literals(gate_names)})) AS gate"
    )
    return aggregate(
        results.unionByName(expected_gates, allowMissingColumns=True),
        ["gate"],
        *_GATE_RESULT_AGGS,
    )


def _format_verdict(failed: Sequence[str]) -> str:
    return f"FAIL: {', '.join(failed)}" if failed else "PASS"
