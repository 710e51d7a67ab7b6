"""Tests for the coverage and distribution queries against hand-computed results on a small synthetic market."""

import statistics

import pytest

from panelwright.queries.catalogue import QUERIES
from tests.compare import assert_rows_equal
from tests.samples import (
    asset,
    make_load_log_row,
    make_bar,
    bars,
    day,
    make_exchange,
    make_factor,
    make_payload,
    make_fx_rate,
    write_tables,
)

A = "US:A:equity"
B = "US:B:etf"
C = "LN:C:equity"
INDEX = "INDX:I:index"
DECEMBER, JANUARY, FIRST, SECOND = map(
    day, ("2023-12-01", "2024-01-01", "2024-01-02", "2024-01-03")
)
# Monthly panel returns: A in December, then A, B and C in January. Their mean is 0.25.
RETURNS = [0.0, 1.0, -0.5, 0.5]
STD_DEV = 0.3125**0.5
NORMAL_DIST = statistics.NormalDist(0.25, STD_DEV)

EXPECTED = {
    "universe_summary": [
        ("all", "all", 4, 2, 2),
        *(
            ("asset_class", *row)
            for row in [("equity", 2, 1, 1), ("etf", 1, 0, 1), ("index", 1, 1, 0)]
        ),
        *(
            ("exchange", *row)
            for row in [("US", 2, 1, 1), ("LN", 1, 0, 1), ("INDX", 1, 1, 0)]
        ),
    ],
    "survivorship_mix": [
        ("equity", 1, 1, 0.5),
        ("etf", 0, 1, 1.0),
        ("(all)", 1, 2, 2 / 3),
    ],
    "currency_ranking": [("USD", 1, 2), ("GBX", 2, 1), ("ISK", 3, 1)],
    "load_coverage": [
        ("prices", 2, 1, 1, 5, 0.4, 2 / 3),
        ("(none)", 0, 0, 1, 1, 0.0, None),
    ],
    "fx_coverage": [
        ("GBP", 1, 3, 1, FIRST, SECOND, False),
        ("EUR", 0, 1, 1, FIRST, FIRST, False),
        ("ISK", 1, 0, 0, None, None, True),
    ],
    "factor_coverage": [("Global", "FF3", "daily", 2, FIRST, SECOND)],
    "exchange_ranking": [
        ("US", 1, None, "North America", 2, 6, DECEMBER, day("2024-01-04")),
        ("LN", 2, None, "Isles", 1, 2, FIRST, SECOND),
    ],
    "universe_growth": [(2023, 1, 0, 0, 0), (2024, 2, 0, 0, 1)],
    "history_depth": [
        *(
            ("years", n, n / 40, (n + 1) / 40, {0: 3, 39: 1}.get(n, 0), 0.0)
            for n in range(40)
        ),
        *(
            (
                "bars",
                n,
                1 + n / 25,
                1 + (n + 1) / 25,
                {0: 1, 25: 1, 49: 2}.get(n, 0),
                2.5,
            )
            for n in range(50)
        ),
    ],
    "monthly_breadth": [(DECEMBER, 1, False), (JANUARY, 3, True)],
    "return_moments": [(4, 0.25, STD_DEV, 0.0, -1.2)],
    "return_histogram": [
        (n, edge, edge + 0.0075, count, count / 0.03, NORMAL_DIST.pdf(edge + 0.00375))
        for n, edge, count in (
            (n, n * 0.0075 - 0.5, int(n in (0, 66, 133, 199))) for n in range(200)
        )
    ],
    "winsor_sensitivity": [
        (DECEMBER, 1, 0.0, 0.0, 0, 0, 0.0, None, 0.0, None, 0.0),
        (
            JANUARY,
            3,
            -0.48,
            0.99,
            1,
            1,
            1 / 3,
            (7 / 12) ** 0.5,
            1.01 / 3,
            statistics.stdev([-0.48, 0.5, 0.99]),
            0.5,
        ),
    ],
    "liquidity_measures": [
        (A, DECEMBER, 1, None, 0, None),
        (A, JANUARY, 2, 0.0, 2, (0.5 / 100 + 1 / 200) / 2),
        (B, JANUARY, 2, 0.0, 1, 0.5 / 200),
        (C, JANUARY, 2, 1.0, 0, None),
        (INDEX, JANUARY, 1, 0.0, 0, None),
    ],
    "fx_triangulation": [
        (FIRST, "GBP", "EUR", 1.2, 1.25, -0.04, True),
        (SECOND, "GBP", "EUR", 1.2, None, None, False),
    ],
    "index_membership_asof": [
        ("WIDE", DECEMBER, A, DECEMBER),
        ("WIDE", JANUARY, A, DECEMBER),
    ],
    "backfill_runs": [(A, "yearly", "Cash_Flow", "cash", 4, 2, 0.5, day("2023-12-31"))],
    "top_performers": [
        ("US", DECEMBER, 1, A, "Alder", 0.0, None, 2.0, None),
        ("US", JANUARY, 1, A, "Alder", 1.0, None, 1.5, 100.0),
        ("US", JANUARY, 2, B, None, -0.5, None, 3.0, 100.0),
        ("LN", JANUARY, 1, C, None, 0.5, None, 2.5, 0.0),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    series_key = {
        "asset_id": A,
        "period_type": "yearly",
        "statement_type": "Cash_Flow",
        "line_item": "cash",
    }
    yearly_values = enumerate([0.0, None, 0.0, -3.0, 0.0], start=2020)
    membership_intervals = [
        (A, "2023-12-01", "2024-01-01"),
        (A, "2024-01-01", None),
        (B, "2024-01-02", None),
        (C, None, None),
    ]
    members = [
        dict(zip(("asset_id", "start_date", "end_date"), interval))
        for interval in membership_intervals
    ]
    load_attempts = [
        make_load_log_row(A, "prices", status)
        for status in ("ok", "ok", "OK", "failed", "no_data")
    ]
    cross_rates = [
        make_fx_rate("GBP", rate_date, 1.2, "EUR") for rate_date in (FIRST, SECOND)
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        dim_exchange=[
            make_exchange("US", region="North America"),
            make_exchange("LN", region="Isles"),
        ],
        dim_asset=[
            asset(A, name="Alder"),
            asset(B, is_active=None),
            asset(C, currency="GBX", is_active=False),
            asset(INDEX, currency="ISK"),
        ],
        raw_price_daily=[
            make_bar(A, DECEMBER, 2.0, volume=None),
            *bars(A, "2024-01-02", [1.0, 2.0]),
            *bars(B, "2024-01-02", [4.0, 2.0, None]),
            *bars(C, "2024-01-02", [2.0, 3.0], volume=0),
            make_bar(INDEX, FIRST, 9.0),
        ],
        raw_fx_daily=[
            make_fx_rate("GBP", FIRST, 1.5),
            make_fx_rate("EUR", FIRST, 1.2),
            *cross_rates,
        ],
        factor_return=[
            make_factor("smb", FIRST, 0.1),
            make_factor("hml", SECOND, None),
        ],
        raw_fundamental=[
            {**series_key, "report_date": day(f"{year}-12-31"), "value": value}
            for year, value in yearly_values
        ],
        meta_download_log=[*load_attempts, make_load_log_row(A, None, "no_data")],
        landed_payload=[make_payload(1, "index_members", "WIDE", members)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, market, name):
    assert_rows_equal(QUERIES[name](spark, market), EXPECTED[name])
