"""Tests for the cleaning ledger, known identity cases and quality gate errors, using synthetic companies."""

import math
from pathlib import Path

import pytest

from panelwright.operators import evidence, ledger
from panelwright.plans import acceptance
from panelwright.settings import IdentityCase
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import asset, make_bar, bars

A = "US:A:equity"


def _read_saved_report(report):
    return Path(report.counts["report"].removeprefix("file:")).read_text()


def test_ledger_records_first_matching_rule_and_rejects_build_on_count_mismatch(
    make_store, monkeypatch
):
    closes = [math.inf, 0.0, 10.0, 10.0, 60.0, 10.0, 99_000.0, 10.0, 35.0, 35.0]
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=[
            *bars(A, "2024-01-01", closes),
            make_bar("US:X:etf", "2024-01-31", None),
        ],
    )
    report = acceptance.build_cleaning_ledger(store)
    assert_rows_equal(
        report.rows.selectExpr("day(date)", "rule", "outcome", "close"),
        [
            (31, "unknown_instrument", "removed", None),
            (1, "missing_price", "removed", None),
            (2, "non_positive_price", "removed", 0.0),
            (3, "first_bar", "no_return", 10.0),
            (5, "reversal", "screened", 60.0),
            (8, "reversal", "screened", 10.0),
            (9, "sentinel", "screened", 99_000.0),
            (10, "reversal", "screened", 10.0),
        ],
    )
    assert "| US | reversal | screened | 3 |" in _read_saved_report(report)
    assert _read_saved_report(report).endswith(
        "PASS: 8 cleaned and 3 removed bars, of 11 raw ones\n"
    )

    monkeypatch.delitem(ledger.REMOVAL_RULES, "non_positive_price")
    with pytest.raises(acceptance.BuildRejected):
        acceptance.build_cleaning_ledger(store)


def test_identity_checks_report_each_case_and_reject_build_without_writing_tables(
    make_store,
):
    isins = {
        "US:OLD:equity": "AA000001101",
        "US:NEW:equity": "AA000001101",
        "US:NEW-B:equity": "AA000001202",
    }
    store = make_store(
        dim_asset=[asset(asset_id, isin=isin) for asset_id, isin in isins.items()],
        raw_price_daily=[make_bar(asset_id, "2024-01-02", 1.0) for asset_id in isins],
    )
    old_id, new_id, class_b_id = isins
    cases = [
        IdentityCase("ticker_change", (old_id, new_id)),
        IdentityCase("share_classes", (new_id, class_b_id)),
        IdentityCase("ticker_reuse", (old_id,)),
        IdentityCase("cross_listing", (new_id, "LN:GONE:equity"), name="unlisted"),
    ]
    with pytest.raises(acceptance.BuildRejected) as exc_info:
        acceptance.check_identity_anchors(store, cases)
    report = exc_info.value.report
    assert collect_sorted_rows(report.rows) == [
        ("share_classes", 2, 2, 1, True),
        ("ticker_change", 2, 1, 1, True),
        ("ticker_reuse", 1, 1, 1, False),
        ("unlisted", 1, 1, 1, False),
    ]
    assert f"{class_b_id}@2024-01-02" in _read_saved_report(
        report
    ) and _read_saved_report(report).endswith("FAIL: ticker_reuse, unlisted\n")
    assert not list(Path(store.root.location.removeprefix("file:")).glob("*/_versions"))


def test_gate_error_fails_job_after_remaining_gates_run(make_store, monkeypatch):
    def raise_gate_error(daily_df, _gates):
        return daily_df.selectExpr(
            "asset_id AS subject",
            "double(raise_error('lost')) AS observed",
            "true AS passed",
        )

    monkeypatch.setattr(evidence, "splits_leave_no_jump", raise_gate_error)
    store = make_store(
        dim_asset=[asset(A)], raw_price_daily=bars(A, "2024-01-01", [1.0, 1.1])
    )
    with pytest.raises(acceptance.GateEvaluationError) as exc_info:
        acceptance.acceptance_evidence(store)
    text = _read_saved_report(exc_info.value.report)
    assert (
        "| split_anchors | error |" in text
        and "## survivorship" in text
        and "lost" in str(exc_info.value.__cause__)
    )
