"""Tests for screens, total returns and the absence of look-ahead bias against hand-computed values."""

import math

import pytest

from panelwright import Datasets, tables
from panelwright.operators import currency, point_in_time, total_return
from panelwright.operators.screens import ScreenFlag
from panelwright.plans import builds, layers
from panelwright.settings import ScreenSettings, Settings
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    Stopped,
    asset,
    make_bar,
    bars,
    day,
    make_exchange,
    make_factor,
    make_fx_rate,
)

A, B = "US:A:equity", "US:B:equity"


def _make_split(ex_date, ratio):
    return {"asset_id": A, "date": day(ex_date), "split_ratio": ratio}


def _make_dividend(ex_date, value, paid=None):
    return {
        "asset_id": A,
        "date": day(ex_date),
        "value": value,
        "unadjusted_value": paid,
    }


def _make_share_count(report_date, value, filed=None):
    series_key = {
        "period_type": "quarterly",
        "statement_type": "Balance_Sheet",
        "line_item": "sharesOutstanding",
    }
    return {
        "asset_id": A,
        "report_date": day(report_date),
        "value": value,
        "filing_date": filed and day(filed),
        **series_key,
    }


def test_screens_flag_reversals_stale_runs_and_low_prices(make_store):
    store = make_store(
        dim_exchange=[make_exchange("US", price_floor=10.5)],
        dim_asset=[asset(A)],
        raw_price_daily=bars(
            A, "2024-01-01", [10.0, 50.0, 11.0, 11.0, 11.0, 12.0, 12.0]
        ),
    )
    report = layers.screen_bars(store, Settings(screens=ScreenSettings(stale_run=3)))
    spike_flags = ScreenFlag.LOW_PRICE | ScreenFlag.REVERSAL | ScreenFlag.EXTREME
    expected_flags = [
        0,
        spike_flags,
        ScreenFlag.REVERSAL | ScreenFlag.STALE,
        ScreenFlag.STALE,
        ScreenFlag.STALE,
        0,
        0,
    ]
    assert [
        row[1] for row in collect_sorted_rows(report.rows, "date", "screen_flags")
    ] == expected_flags
    assert report.rows.filter("screened_return IS NULL").count() == 3
    assert report.counts == {
        "rows": 7,
        "low_price": 1,
        "reversal": 2,
        "extreme": 1,
        "stale": 3,
        "sentinel": 0,
    }


def test_corporate_actions_apply_on_next_valid_bar(make_store):
    closes = {
        "2024-01-04": 400.0,
        "2024-01-05": 101.0,
        "2024-01-08": 99_999.0,
        "2024-01-09": 16.0,
    }
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=[make_bar(A, date, close) for date, close in closes.items()],
        raw_split=[
            _make_split("2024-01-04", "9/1"),
            _make_split("2024-01-05", "4/1"),
            _make_split("2024-01-06", " 3 / 1 "),
            _make_split("2024-01-07", "2:1"),
            _make_split("2024-01-08", "2.0/1.0"),
            _make_split("2024-01-10", "9/1"),
        ],
        raw_dividend=[
            _make_dividend("2024-01-06", 9.0, paid=0.25),
            _make_dividend("2024-01-06", 0.75),
            _make_dividend("2024-01-09", -1.0),
        ],
    )
    assert_rows_equal(
        layers.build_total_returns(store).rows.selectExpr(
            "day(date)", "split_factor", "dividend", "return_pit", "tri"
        ),
        [
            (4, 1.0, 0.0, None, 1.0),
            (5, 4.0, 0.0, 0.01, 1.01),
            (9, 6.0, 1.0, 1 / 101, 1.02),
        ],
    )


def test_missing_split_is_recorded_as_divergent_day(make_store):
    price_rows = bars(A, "2024-01-01", [10.0, 11.0, 12.0, 11.0])
    for row in price_rows[:2]:
        row["close"] *= 2
    store = make_store(dim_asset=[asset(A)], raw_price_daily=price_rows)
    assert collect_sorted_rows(
        layers.reconcile_returns(store).rows, "n_divergent", "passed"
    ) == [(1, False)]
    assert_rows_equal(
        store.read(tables.DIVERGENT_DAYS), [(A, day("2024-01-03"), 12 / 22 - 1, 1 / 11)]
    )


def _get_spinoff_traces(store):
    return total_return.detect_spinoff_distortions(
        Datasets(store).total_returns, store.read(tables.ACTION_NOTICES)
    )


def test_spinoff_detection_uses_only_latest_notice_per_action(spark, make_store):
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=bars(A, "2024-01-03", [10.0, 10.0, 10.0, 8.0]),
    )
    notices_df = spark.sql(f"""SELECT *, '{A}' AS asset_id FROM VALUES
        (1, 1, DATE '2024-01-04', 'rights', 'announced', '11/10'), (2, 1, DATE '2024-01-04', 'rights', 'CANCELLED', ''),
        (3, 2, DATE '2024-01-05', 'split', 'confirmed', '2/1'), (4, 3, DATE '2024-01-06', 'SPINOFF', NULL, '5/4')
        AS t(notice_id, action_id, ex_date, kind, status, split_ratio)""")
    store.append(tables.ACTION_NOTICES, notices_df)
    assert_rows_equal(
        _get_spinoff_traces(store).selectExpr("day(date)", "reason", "confidence"),
        [(8, "announced", 0.8)],
    )


def test_actions_apply_on_first_bar_from_ex_date_and_ambiguous_kinds_require_price_drop(
    spark, make_store
):
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=bars(A, "2024-01-03", [10.0, 8.0, 8.0, 4.0, 2.0]),
        raw_split=[_make_split("2024-01-09", "2/1")],
    )
    notices_df = spark.sql(
        f"""SELECT *, '{A}' AS asset_id, make_date(2024, 1, day) AS ex_date FROM VALUES
        (1, 1, 3, 'spinoff', NULL, NULL), (2, 2, 4, NULL, NULL, ' 5 / 4'), (3, 3, 5, 'Other', NULL, '5/4'),
        (4, 4, 5, 'rights ', NULL, '5/4'), (5, 5, 6, 'RIGHTS', 'cancelled ', ''), (6, 6, 7, 'spinoff', NULL, NULL),
        (6, 6, 7, 'spinoff', NULL, NULL), (7, 7, 8, 'split', NULL, '2/1'), (8, 8, 9, 'split', NULL, '2/1'),
        (9, 9, 9, 'rights', NULL, NULL), (10, 9, 9, 'rights', 'Cancelled', NULL), (11, 10, 10, 'rights', NULL, NULL)
        AS t(notice_id, action_id, day, kind, status, split_ratio)"""
    )
    flagged_df = total_return.flag_spinoffs(Datasets(store).total_returns, notices_df)
    assert_rows_equal(
        flagged_df.selectExpr(
            "day(date)", "n_actions", "action_kind", "low_confidence"
        ),
        [
            (4, 1, "suspected", True),
            (8, 3, "spinoff", True),
            *((day_of_month, 0, None, False) for day_of_month in (3, 5, 9)),
        ],
    )


def test_synthetic_spinoffs_are_flagged_and_ordinary_actions_are_not(make_store):
    closes = [100.0, 50.0, 49.0, 46.0, 36.0, 28.26, 14.13, 10.0, 9.0]
    # The last three days are an unreported 2-for-1 split, a real loss and a sentinel price.
    adjusted_closes = [20.0] * 7 + [20 * 10 / 14.13, 99_999.0]
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=[
            {**row, "adjusted_close": price}
            for row, price in zip(bars(A, "2024-01-01", closes), adjusted_closes)
        ],
        raw_split=[
            _make_split("2024-01-02", "2/1"),
            _make_split("2024-01-04", "1065/1000"),
        ],
        raw_dividend=[
            _make_dividend("2024-01-03", 1.0),
            _make_dividend("2024-01-05", 10.0),
        ],
    )
    assert_rows_equal(
        _get_spinoff_traces(store).selectExpr("day(date)", "reason", "confidence"),
        [
            (4, "fractional_split", 1 / 1.065),
            (5, "large_payout", 36 / 46),
            (8, "hidden_adjustment", 0.785),
        ],
    )


def test_spinoff_detection_ignores_stock_dividends_but_flags_large_irregular_ratio(
    make_store,
):
    # The last two days are a stock dividend and a 4-for-3 split, both missing from the feed.
    closes = [100 / math.prod((1.05, 1.319, 1.05, 4 / 3)[:n]) for n in range(5)]
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=bars(A, "2024-01-01", closes, adjusted_close=20.0),
        raw_split=[
            _make_split("2024-01-02", "21/20"),
            _make_split("2024-01-03", "1319/1000"),
        ],
    )
    flagged_df = _get_spinoff_traces(store)
    assert collect_sorted_rows(flagged_df, "day(date)", "reason") == [
        (3, "fractional_split")
    ]


def test_retired_currency_converts_via_successor_rate(make_store):
    retirement_fields = {
        "default_currency": "EUR",
        "retired_currency": "OLD",
        "retired_on": day("2024-01-03"),
        "retired_per_unit": 4.0,
    }
    datasets = Datasets(
        make_store(
            dim_exchange=[make_exchange("US", **retirement_fields)],
            dim_asset=[asset(A, currency="OLD")],
            raw_price_daily=bars(A, "2024-01-01", [10.0] * 3),
            raw_fx_daily=[
                make_fx_rate("OLD", "2024-01-02", 0.25),
                make_fx_rate("EUR", "2023-12-01", 1.2),
                make_fx_rate("EUR", "2024-01-04", 9.0),
            ],
        )
    )
    converted_df = currency.with_usd_prices(
        datasets.bars, datasets.converter
    ).selectExpr("day(date)", "close_usd")
    assert_rows_equal(converted_df, [(1, None), (2, 2.5), (3, 3.0)])


def test_late_filing_does_not_override_newer_report(make_store):
    statements = [
        _make_share_count("2023-06-30", 1.0),
        _make_share_count("2023-09-30", 2.0, filed="2024-04-15"),
        _make_share_count("2023-12-31", 3.0),
    ]
    price_rows = [make_bar(A, f"2024-0{month}-15", 1.0) for month in (3, 4, 5)]
    datasets = Datasets(
        make_store(
            dim_asset=[asset(A)], raw_price_daily=price_rows, raw_fundamental=statements
        )
    )
    asof_df = point_in_time.join_fundamentals_asof(
        datasets.monthly_returns, datasets[tables.STATEMENTS]
    )
    assert collect_sorted_rows(asof_df, "month(month)", "value") == [
        (3, 1.0),
        (4, 3.0),
        (5, 3.0),
    ]


def test_full_build_has_no_look_ahead_and_is_restartable(
    make_store, stop_before_publishing
):
    closes = {
        "2024-01-31": 40.0,
        "2024-02-29": 22.0,
        "2024-03-28": 11.0,
        "2024-05-31": 11.0,
    }
    store = make_store(
        dim_asset=[
            asset(
                A,
                delist_date=day("2024-06-10"),
                delist_reason="performance",
                venue="OTC",
            ),
            asset(B, name="B Warrant"),
        ],
        raw_price_daily=[
            *(
                make_bar(asset_id, date, close)
                for date, close in closes.items()
                for asset_id in (A, B)
            ),
            make_bar(A, "2024-04-02", 0.0),
        ],
        raw_split=[_make_split("2024-02-10", "2/1")],
        raw_fundamental=[
            _make_share_count("2023-09-30", 100.0),
            _make_share_count("2023-12-31", 999.0),
        ],
        factor_return=[make_factor("mkt_rf", "2024-02-01", 0.05, frequency="monthly")],
    )
    stop_before_publishing(tables.DELISTING_RETURNS)
    with pytest.raises(Stopped):
        builds.build_point_in_time_panel(store, run_id="monthly")
    report = builds.build_point_in_time_panel(store, run_id="monthly")

    columns = (
        "string(month)",
        "return_pit",
        "mktcap_beg",
        "delisting_return",
        "mkt_rf",
        "mkt_rf_known",
        "in_clean_view",
    )
    assert_rows_equal(
        report.rows.selectExpr(*columns),
        [
            ("2024-01-01", None, None, None, None, None, False),
            ("2024-02-01", 0.1, 4000.0, None, 0.05, None, True),
            ("2024-03-01", -0.5, 4400.0, None, None, 0.05, True),
            ("2024-05-01", 0.0, None, -0.55, None, 0.05, False),
        ],
    )
    (impact_df,) = report.details.values()
    assert {rule: count for rule, count in collect_sorted_rows(impact_df) if count} == {
        "bars_with_impossible_prices": 1,
        "instruments_with_telltale_names": 1,
        "months_with_imputed_delisting": 1,
        "months_outside_clean_view": 2,
    }
