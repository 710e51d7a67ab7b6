"""Tests that split diagnosis recovers the date and ratio of splits injected into synthetic price histories."""

import math
import random
from fractions import Fraction
from itertools import count

from panelwright import tables
from panelwright.functions.numeric import simplest_fraction
from panelwright.plans.layers import diagnose_splits
from panelwright.settings import Settings, SplitSettings
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import asset, make_bar, make_df, generate_weekdays

DAYS = generate_weekdays("2024-01-01", 60)


def _make_split_store(make_store, **splits_by_ticker):
    """Build a store from each ticker's (actual, recorded) splits, both mapping bar index to split ratio."""
    rng, prices, splits = random.Random(6), [], []
    for ticker, (actual, recorded) in splits_by_ticker.items():
        asset_id, adjusted_close, shares = f"US:{ticker}:equity", 0.5, 1
        for n, dt in enumerate(DAYS):
            adjusted_close = adjusted_close * rng.uniform(0.9, 1.1)
            shares = shares * Fraction(actual.get(n, 1))
            prices.append(
                make_bar(
                    asset_id, dt, adjusted_close / shares, adjusted_close=adjusted_close
                )
            )
        splits += [
            {"asset_id": asset_id, "date": DAYS[n], "split_ratio": ratio}
            for n, ratio in recorded.items()
        ]
    assets = [asset(f"US:{ticker}:equity") for ticker in splits_by_ticker]
    return make_store(dim_asset=assets, raw_price_daily=prices, raw_split=splits)


def _collect_findings(report):
    findings_df = report.rows.selectExpr(
        "split(asset_id, ':')[1]", "* EXCEPT (asset_id, implied_ratio)"
    )
    index_by_date = {dt: n for n, dt in enumerate(DAYS)}
    return [
        (ticker, index_by_date[dt], kind, index_by_date.get(recorded_date), *ratio)
        for ticker, dt, kind, recorded_date, *ratio in collect_sorted_rows(findings_df)
    ]


def test_classifies_each_type_of_split_discrepancy(make_store):
    store = _make_split_store(
        make_store,
        RIGHT=({5: "7/1"}, {5: "7/1"}),
        MISSED=({5: "3/2", 40: "1/10"}, {}),
        LATE=({5: "21/20"}, {9: "21/20"}),
        EARLY=({9: "2/5"}, {5: "2/5"}),
        PHANTOM=({}, {5: "2/1"}),
        WRONG=({5: "3/1"}, {5: "2/1"}),
        FAR=({5: "2/1"}, {28: "2/1"}),
        TIED=({6: "2/1", 8: "2/1"}, {7: "2/1"}),
        HUGE=({5: "1/20000"}, {}),
        QUIET=({5: "103/100"}, {}),
    )
    initial_version = store.version(tables.SPLITS)
    report = diagnose_splits(store)
    assert_rows_equal(
        _collect_findings(report),
        [
            ("RIGHT", 5, "confirmed", None, 7, 1),
            ("MISSED", 5, "missed", None, 3, 2),
            ("MISSED", 40, "missed", None, 1, 10),
            ("LATE", 5, "misdated", 9, 21, 20),
            ("EARLY", 9, "misdated", 5, 2, 5),
            ("PHANTOM", 5, "unconfirmed", None, 1, 1),
            ("WRONG", 5, "unconfirmed", None, 3, 1),
            ("FAR", 5, "missed", None, 2, 1),
            ("FAR", 28, "unconfirmed", None, 1, 1),
            ("TIED", 6, "misdated", 7, 2, 1),
            ("TIED", 8, "missed", None, 2, 1),
            ("HUGE", 5, "missed", None, None, None),
        ],
    )
    assert report.counts == {
        "rows": 12,
        "confirmed": 1,
        "unconfirmed": 3,
        "missed": 5,
        "misdated": 3,
    }
    assert store.version(tables.SPLITS) == initial_version


def test_thresholds_are_configurable(make_store):
    store = _make_split_store(
        make_store, FAR=({5: "2/1"}, {28: "2/1"}), QUIET=({5: "103/100"}, {})
    )
    sensitive_settings = Settings(
        splits=SplitSettings(jump=1.02, pairing_days=31, ratio_tolerance=1e-9)
    )
    assert _collect_findings(diagnose_splits(store, sensitive_settings)) == [
        ("FAR", 5, "misdated", 28, 2, 1),
        ("QUIET", 5, "missed", None, 103, 100),
    ]


def test_simplest_fraction_matches_brute_force_search(spark):
    def brute_force_fraction(ratio):
        low = Fraction(ratio * 0.999)
        high = Fraction(ratio * 1.001)
        return next(
            (math.ceil(low * denom), denom)
            for denom in count(1)
            if math.ceil(low * denom) <= high * denom
        )

    rng = random.Random(9)
    ratios = [
        1e-4,
        1.0,
        1e4,
        math.pi,
        (1 + 5**0.5) / 2,
        *(10 ** rng.uniform(-3, 4) for _ in range(400)),
    ]
    fraction_expr = simplest_fraction("ratio * 0.999D", "ratio * 1.001D")
    actual_df = make_df(spark, "ratio double", zip(ratios)).selectExpr(
        "ratio", f"inline(array({fraction_expr}))"
    )
    assert_rows_equal(
        actual_df, [(ratio, *brute_force_fraction(ratio)) for ratio in ratios]
    )
