"""Tests for portfolio sorts and return comparisons on synthetic data against hand-computed values."""

import statistics
from datetime import date

import pytest

from panelwright import tables
from panelwright.operators import comovement, delisting, portfolios
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import make_arrow_table, make_factor, make_df, generate_weekdays

MONTHLY_SCHEMA = """asset_id string, month date, region string, return_pit double, return_usd double, mktcap_local double,
    mktcap_beg double"""
JANUARY = date(2024, 1, 1)


def _make_table_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def _make_monthly_row(asset_id, monthly_return, market_cap, month=JANUARY, region="US"):
    return (
        asset_id,
        month,
        region,
        monthly_return,
        monthly_return,
        market_cap,
        market_cap,
    )


def _make_line_item(
    asset_id, line_item, value, year=2023, statement_type="Balance_Sheet"
):
    return {
        "asset_id": asset_id,
        "report_date": date(year, 6, 30),
        "period_type": "quarterly",
        "statement_type": statement_type,
        "line_item": line_item,
        "value": float(value),
    }


def test_market_returns_are_weighted_by_beginning_market_cap(spark):
    monthly_df = make_df(
        spark,
        MONTHLY_SCHEMA,
        [
            _make_monthly_row("a", 0.1, 300.0),
            _make_monthly_row("b", -0.1, 100.0),
            _make_monthly_row("c", 9.0, None),
        ],
    )
    assert_rows_equal(
        portfolios.value_weighted_returns(monthly_df),
        [("US", JANUARY, 2, 400.0, 0.05, 0.0)],
    )


def test_two_by_three_sorts_of_ten_firms(spark):
    # Firm n has market cap n and returns n percent. Firms 1, 2 and 6 have the lowest book-to-market ratios.
    book_to_market = {1: 1, 2: 2, 6: 3, 3: 4, 4: 5, 7: 6, 8: 7, 5: 8, 9: 9, 10: 10}
    monthly_df = make_df(
        spark,
        MONTHLY_SCHEMA,
        [_make_monthly_row(str(n), n / 100, float(n)) for n in book_to_market],
    )
    statements_df = _make_table_df(
        spark,
        tables.STATEMENTS,
        [
            _make_line_item(str(n), "bookEquity", n * ratio)
            for n, ratio in book_to_market.items()
        ],
    )
    factors_df = _make_table_df(
        spark, tables.FACTORS, [make_factor("rf", JANUARY, 0.01, frequency="monthly")]
    )
    small_low = 5 / 3
    small_middle = 25 / 7
    small_high = 5
    big_low = 6
    big_middle = 113 / 15
    big_high = 181 / 19
    assert_rows_equal(
        portfolios.compute_factor_replication(
            monthly_df, statements_df, factors_df
        ).select("factor_name", "own_return", "passed"),
        [
            ("mkt_rf", 0.07 - 0.01, False),
            (
                "smb",
                (
                    small_low
                    + small_middle
                    + small_high
                    - big_low
                    - big_middle
                    - big_high
                )
                / 300,
                False,
            ),
            ("hml", (small_high + big_high - small_low - big_low) / 200, False),
        ],
    )


def test_global_sort_recovers_synthetic_premium_for_every_signal(spark):
    # Firms with higher n are smaller, cheaper and more profitable, with lower asset growth and higher momentum.
    monthly_rows, line_items = [], []
    for n in range(1, 5):
        asset_id, region = str(n), ("US", "Europe")[n % 2]
        monthly_rows += [
            _make_monthly_row(asset_id, n / 100, None, date(2023, month, 1), region)
            for month in range(1, 13)
        ]
        monthly_rows.append(
            _make_monthly_row(asset_id, n / 10, 10.0 - n, region=region)
        )
        line_items += [
            _make_line_item(asset_id, "bookEquity", n),
            _make_line_item(
                asset_id, "netIncome", n * n, statement_type="Income_Statement"
            ),
        ]
        line_items += [
            _make_line_item(asset_id, "totalAssets", 10, year=2022),
            _make_line_item(asset_id, "totalAssets", 20 - n),
        ]
    spreads_df = portfolios.compute_signal_returns(
        make_df(spark, MONTHLY_SCHEMA, monthly_rows),
        _make_table_df(spark, tables.STATEMENTS, line_items),
    )
    expected_premium = (7 * 0.3 + 6 * 0.4) / 13 - 0.1
    assert_rows_equal(
        spreads_df,
        [
            (signal, "Global", JANUARY, 4, expected_premium)
            for signal in portfolios.SIGNALS
        ],
    )


def test_factor_dated_one_month_early_is_detected_at_lag_one(spark):
    returns = [0.03, -0.02, 0.05, 0.01, -0.04, 0.0]
    market_df = make_df(
        spark,
        "region string, month date, vw_return double",
        [("Global", date(2024, n + 2, 1), r) for n, r in enumerate(returns)],
    )
    published_factors = [
        make_factor("mkt_rf", date(2024, n + 1, 1), r, frequency="monthly")
        for n, r in enumerate(returns)
    ]
    lead_lag_df = portfolios.market_lead_lag(
        market_df, _make_table_df(spark, tables.FACTORS, published_factors)
    )
    assert_rows_equal(
        lead_lag_df.filter("lag_months IN (0, 1)").drop("region"),
        [
            (0, 5, statistics.correlation(returns[:-1], returns[1:]), False),
            (1, 6, 1.0, True),
        ],
    )


def test_small_cap_delisting_lowers_only_its_bucket_mean(spark):
    monthly_df = make_df(
        spark,
        MONTHLY_SCHEMA,
        [_make_monthly_row(str(n), 0.1, float(n)) for n in range(1, 5)],
    )
    schema = (
        "asset_id string, month date, delisting_return double, adjusted_return double"
    )
    bias_df = delisting.delisting_bias(
        monthly_df, make_df(spark, schema, [("1", JANUARY, -0.3, -0.23)]), buckets=2
    )
    assert_rows_equal(
        bias_df, [(1, 2, 1, 0.1, -0.065, -0.165), (2, 2, 0, 0.1, 0.1, 0.0)]
    )


def test_portfolios_are_sorted_on_previous_month_beta(spark):
    schema = """asset_id string, month date, asset_class string, beta_local double, return_local double,
        excess_return_usd double"""
    betas = {"a": {1: 0.5, 2: 9.0}, "b": {1: 1.5, 2: 0.1}, "gap": {1: 1.0, 3: 1.0}}
    rows = [
        (asset_id, date(2024, month, 1), "equity", beta, 0.0, beta / 10)
        for asset_id in betas
        for month, beta in betas[asset_id].items()
    ]
    portfolio_returns_df = portfolios.compute_beta_sorted_returns(
        make_df(spark, schema, rows), portfolios=2
    )
    assert_rows_equal(
        portfolio_returns_df.drop("month"), [(1, 1, 0.5, 0.9), (2, 1, 1.5, 0.01)]
    )


def test_cross_region_correlation_detects_one_day_lag_across_weekend(spark):
    returns = [0.03, -0.02, 0.05, 0.01, -0.04, 0.0]
    dates = generate_weekdays("2024-01-03", 7)
    rows = [("West", d, r) for d, r in zip(dates, returns)] + [
        ("East", d, r) for d, r in zip(dates[1:], returns)
    ]
    returns_df = make_df(
        spark,
        "region string, date date, mean_return double",
        [*rows, ("Lone", date(2020, 1, 1), 0.1)],
    )
    correlations = {
        tuple(row[:3]): row[3:]
        for row in collect_sorted_rows(
            comovement.compute_cross_region_correlations(returns_df)
        )
    }
    assert len(correlations) == 9 and correlations["East", "Lone", 0] == (0, None, None)
    expected_total = (
        1
        + statistics.correlation(returns[:-1], returns[1:])
        + statistics.correlation(returns[:-2], returns[2:])
    )
    assert correlations["East", "West", 1] == pytest.approx((6, 1.0, expected_total))
