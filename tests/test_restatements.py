"""Tests for point-in-time financial statements, using synthetic filings."""

import random
from datetime import datetime, timedelta
from itertools import groupby

from panelwright import tables
from panelwright.operators.restatements import fundamentals_timeline
from panelwright.plans.statements import (
    build_fundamentals_timeline,
    statements_known_on,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import make_arrow_table, day, make_payload

A = "US:A:equity"
SERIES = {
    "asset_id": A,
    "period_type": "quarterly",
    "statement_type": "Balance_Sheet",
    "line_item": "cash",
}


def _make_fundamentals_payload(arrival, fetch_date, cash_by_period):
    periods = {
        period_end: {"cash": value} for period_end, value in cash_by_period.items()
    }
    document = {"Financials": {"Balance_Sheet": {"quarterly": periods}}}
    return make_payload(
        arrival,
        "fundamentals",
        A,
        document,
        fetched_at=datetime.fromisoformat(f"{fetch_date}T23:00"),
    )


def test_restatement_is_visible_only_from_its_fetch_date(make_store):
    store = make_store(
        raw_fundamental=[{**SERIES, "report_date": day("2023-11-30"), "value": 1.0}],
        landed_payload=[
            _make_fundamentals_payload(1, "2024-03-10", {"2023-11-30": 1}),
            _make_fundamentals_payload(
                2, "2024-04-10", {"2023-11-30": 2, "2024-02-29": 5}
            ),
            _make_fundamentals_payload(
                3, "2024-07-10", {"2023-11-30": 3, "2024-02-29": None}
            ),
        ],
    )
    initial_version = store.version(tables.STATEMENTS)
    report = build_fundamentals_timeline(store)
    assert_rows_equal(
        report.rows.drop(*SERIES),
        [
            (day("2024-02-29"), day("2024-04-10"), day("2023-11-30"), 1.0, None, False),
            (day("2024-04-10"), day("2024-05-29"), day("2023-11-30"), 2.0, 2, True),
            (day("2024-05-29"), None, day("2024-02-29"), 5.0, 2, False),
        ],
    )
    assert report.counts == {"observations": 5, "rows": 3, "restatements": 1}
    assert store.version(tables.STATEMENTS) == initial_version

    def collect_values_asof(asof_date):
        return collect_sorted_rows(
            statements_known_on(store, day(asof_date)).rows, "value", "first_reported"
        )

    assert collect_values_asof("2024-04-09") == [(1.0, 1.0)]
    assert collect_values_asof("2024-07-10") == [(3.0, 1.0), (5.0, 5.0)]


def test_timeline_matches_daily_asof_lookup(spark):
    rng = random.Random(4)
    days = [day("2024-01-01") + timedelta(n) for n in range(40)]
    observations = [
        {
            **SERIES,
            "line_item": f"item{rng.randrange(20)}",
            "report_date": rng.choice(days[:3]),
            "usable_from": rng.choice(days),
            "value": float(rng.randrange(3)),
            "fetched_at": datetime(2024, 1, 1, rng.randrange(4)),
            "arrival": n,
        }
        for n in range(500)
    ]
    expected = []
    for item in {obs["line_item"] for obs in observations}:
        series = [obs for obs in observations if obs["line_item"] == item]
        series.sort(
            key=lambda obs: (obs["report_date"], obs["fetched_at"], obs["arrival"])
        )
        latest = [
            (dt, usable[-1])
            for dt in days
            if (usable := [obs for obs in series if obs["usable_from"] <= dt])
        ]
        runs = [
            next(run)
            for _, run in groupby(
                latest, lambda entry: (entry[1]["report_date"], entry[1]["value"])
            )
        ]
        for (_, previous), (start, obs), (end, _) in zip(
            [(None, {}), *runs], runs, [*runs[1:], (None, None)]
        ):
            is_restated = previous.get("report_date") == obs["report_date"]
            expected.append(
                (
                    item,
                    start,
                    end,
                    obs["report_date"],
                    obs["value"],
                    obs["arrival"],
                    is_restated,
                )
            )
    table = tables.STATEMENT_OBSERVATIONS
    actual_df = fundamentals_timeline(
        spark.createDataFrame(make_arrow_table(table, observations), table.schema)
    )
    assert_rows_equal(
        actual_df.drop("asset_id", "period_type", "statement_type"), expected
    )
