"""Tests for job report metrics against hand-computed values. All instruments and payloads are synthetic."""

import pytest

from panelwright.operators import evidence
from panelwright.operators.worklists import CORE_CURRENCIES
from panelwright.plans import acceptance, layers, research, series
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    asset,
    make_bar,
    bars,
    day,
    make_exchange,
    make_factor,
    make_df,
    make_payload,
)

A = "US:A:equity"
B = "US:B:equity"
FUND = "US:F:fund"
LONDON = "LN:C:equity"


def test_currency_is_reported_missing_only_if_direct_and_inverse_pairs_have_no_data(
    make_store,
):
    quotes = [{"date": "2024-01-02", "close": 4.0}]
    store = make_store(
        dim_asset=[
            asset(A, currency="QAA"),
            asset(B, currency="QBB"),
            asset(LONDON, currency="QCC"),
        ],
        landed_payload=[
            make_payload(1, "fx", "QAA-USD", quotes),
            make_payload(2, "fx", "USD-QBB", quotes),
            make_payload(3, "fx", "QCC-USD", []),
        ],
    )
    missing_df = series.load_fx_rates(store).details["Currencies with neither pair"]
    assert collect_sorted_rows(missing_df, "currency") == [
        (currency,) for currency in sorted([*CORE_CURRENCIES, "QCC"])
    ]


def test_unreadable_factor_files_are_reported_and_valid_files_load(make_store):
    store = make_store(
        landed_payload=[
            make_payload(1, "factor_archive", "US/FF3/daily", b"no archive"),
            make_payload(
                2, "ted_spread", "US/Spread/daily", "DATE,TEDRATE\n2020-01-02,0.5\n"
            ),
            make_payload(3, "q_factors", "US/Q/monthly", "<html>"),
        ]
    )
    report = series.load_factors(store)
    assert report.counts == {"added": 1}
    assert collect_sorted_rows(report.details["Unreadable files"], "arrival") == [
        (1,),
        (3,),
    ]


def test_calendar_reports_date_range_and_trading_days(make_store):
    asset_ids = [f"US:T{n}:equity" for n in range(10)]
    store = make_store(
        dim_exchange=[make_exchange("US")],
        dim_asset=map(asset, asset_ids),
        raw_price_daily=[
            row
            for asset_id in asset_ids
            for row in bars(asset_id, "2024-01-04", [1.0] * 3, exchange_code="US")
        ],
    )
    assert_rows_equal(
        layers.build_calendar(store).details["Calendars"],
        [("US", day("2024-01-04"), day("2024-01-08"), 5, 3)],
    )


def test_dividend_summary_filters_by_asset_and_start_date(make_store):
    dividends = [
        (A, "2023-12-29", 9.0),
        (A, "2024-01-01", 1.0),
        (A, "2024-06-03", 2.0),
        (B, "2024-06-03", 7.0),
    ]
    store = make_store(
        dim_asset=[asset(A), asset(B)],
        raw_dividend=[
            {"asset_id": asset_id, "date": day(ex_date), "value": value}
            for asset_id, ex_date, value in dividends
        ],
    )
    report = research.corporate_action_history(store, A, day("2024-01-01"))
    assert report.counts == {"n_dividends": 2, "mean_dividend": 1.5}


def test_sample_summary_excludes_outlier_returns_and_other_exchanges(make_store):
    last_closes = {A: 1.1, B: 0.7, FUND: 4.0, LONDON: 1.5}
    store = make_store(
        dim_exchange=[make_exchange("US"), make_exchange("LN")],
        dim_asset=map(asset, last_closes),
        raw_price_daily=[
            row
            for asset_id, close in last_closes.items()
            for row in bars(asset_id, "2024-01-02", [1.0, close])
        ],
    )
    report = research.research_sample(store, "US", day("2024-01-01"))
    assert report.counts == {"n_assets": 2, "mean_return": pytest.approx(-0.1)}


def test_mean_market_return_ignores_other_models_and_missing_values(make_store):
    store = make_store(
        factor_return=[
            make_factor("mkt_rf", "2024-01-02", 0.01),
            make_factor("mkt_rf", "2024-01-03", 0.03),
            make_factor("mkt_rf", "2024-01-03", 0.5, model="FF5"),
            make_factor("smb", "2024-01-04", 0.2),
        ]
    )
    report = research.factors_wide(store, "FF3", "Global", "daily", day("2024-01-01"))
    assert report.counts == {"n_dates": 3, "mean_market_return": pytest.approx(0.02)}


def test_acceptance_evidence_flags_unadjusted_split_and_survivorship_bias(make_store):
    splits = [
        (A, "2024-01-02", "2/1"),
        (B, "2024-01-06", "2/1"),
        (LONDON, "2024-01-03", "2:1"),
    ]
    store = make_store(
        dim_exchange=[make_exchange("US"), make_exchange("LN")],
        dim_asset=[
            asset(A),
            asset(B, is_active=False),
            asset(FUND, is_active=False),
            asset(LONDON, is_active=None),
        ],
        raw_price_daily=[
            make_bar(A, "2023-12-29", 10.0, adjusted_close=5.0),
            make_bar(A, "2024-01-02", 5.5),
            *bars(B, "2024-01-05", [10.0, 5.0]),
            make_bar(FUND, "2023-12-29", 1.0),
            *bars(LONDON, "2024-01-02", [10.0, 5.0]),
        ],
        raw_split=[
            {"asset_id": asset_id, "date": day(ex_date), "split_ratio": ratio}
            for asset_id, ex_date, ratio in splits
        ],
    )
    report = acceptance.acceptance_evidence(store)
    assert_rows_equal(
        report.rows,
        [
            ("delisting_bias", "decile_1", None, False),
            ("split_anchors", f"{A}@2024-01-02", 0.0, True),
            ("split_anchors", f"{B}@2024-01-08", 0.5, False),
            ("survivorship", "LN/2024", 1.0, True),
            ("survivorship", "US/2023", 0.0, False),
            ("survivorship", "US/2024", 1.0, True),
        ],
    )
    report_text = store.root.read_text(
        report.counts["report"].removeprefix(store.root.path(""))
    )
    assert (
        f"{B}@2024-01-08" in report_text and "## Delisting bias by size" in report_text
    )
    assert report_text.endswith(
        "FAIL: delisting_bias, signals, split_anchors, survivorship\n"
    )


def test_signal_and_delisting_bias_checks_at_threshold_boundaries(spark):
    correlations = [
        ("US", "size", 0.95),
        ("US", "value", 0.949),
        ("US", "momentum", None),
    ]
    results_df = evidence.check_signal_replication(
        make_df(spark, "region string, signal string, correlation double", correlations)
    )
    assert_rows_equal(
        results_df,
        [
            ("US/size", 0.95, True),
            ("US/value", 0.949, False),
            ("US/momentum", None, False),
        ],
    )
    for gap, passed in ((-0.01, True), (-1e-9, False)):
        bias_df = make_df(spark, "decile int, gap double", [(1, gap), (2, -0.5)])
        assert_rows_equal(
            evidence.check_small_cap_delisting_bias(bias_df),
            [("decile_1", gap, passed)],
        )
