"""Tests for diffing builds of the cleaned layer using their hash trees."""

import math

import pytest

from panelwright import Store, tables
from panelwright.operators import provenance
from panelwright.plans import comparison, layers
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import asset, make_bar, bars

A, LONDON = "US:A:equity", "LN:C:equity"


def test_diff_builds_compares_only_month_with_changed_bar(spark, data_dir):
    old_store = Store.branch(spark, data_dir)
    cleaned_df = layers.clean_prices(old_store).rows
    assert_rows_equal(
        comparison.record_fingerprints(old_store).rows,
        provenance.compute_fingerprints(cleaned_df),
    )

    new_store = Store.branch(spark, old_store.root.location)
    target_bar_df = cleaned_df.filter("volume > 0").orderBy("date", "asset_id").limit(1)
    new_store.upsert(
        tables.CLEAN_PRICES,
        target_bar_df.selectExpr("* EXCEPT (volume)", "volume + 1 AS volume"),
    )
    comparison.record_fingerprints(new_store)
    inherited_count, written_count = (
        folder.rows for folder in new_store.version(tables.HASH_TREE).folders
    )
    assert written_count < inherited_count / 4

    report = comparison.diff_builds(new_store, old_store.root.location)
    assert collect_sorted_rows(
        report.rows, *tables.BAR_KEY, "changed_columns"
    ) == collect_sorted_rows(target_bar_df, *tables.BAR_KEY, "'volume'")
    assert report.counts == {
        "rows": 1,
        "added": 0,
        "removed": 0,
        "changed": 1,
        "months_compared": 1,
    }
    assert_rows_equal(
        report.details["Exchanges"].filter("NOT agree").select("exchange_code"),
        target_bar_df.select("exchange_code"),
    )


def test_preview_revisions_reports_bar_changes_without_modifying_raw_tables(
    spark, make_store
):
    staged_bars = [
        make_bar(A, "2024-01-31", 3.0, arrival=1),
        *[make_bar(A, "2024-01-31", 0.0, arrival=2)] * 2,
        make_bar(A, "2024-02-02", 5.0, arrival=3),
        make_bar(LONDON, "2024-01-30", 1.0, arrival=4, open=math.nan),
    ]
    store = make_store(
        dim_asset=[asset(A), asset(LONDON)],
        raw_price_daily=[
            *bars(A, "2024-01-30", [1.0, 2.0, 4.0]),
            make_bar(LONDON, "2024-01-30", 1.0),
        ],
        raw_price_staging=staged_bars,
    )
    raw_version = store.version(tables.PRICES)
    report = comparison.preview_revisions(store)
    assert_rows_equal(
        report.rows.selectExpr(
            "day(date)", "change", "changed_columns", "old_return", "new_return"
        ),
        [
            (31, "removed", None, 1.0, None),
            (1, "changed", "daily_return,log_return,return_flag", 1.0, 3.0),
            (2, "added", None, None, 0.25),
        ],
    )
    assert collect_sorted_rows(report.details["Exchanges"]) == [
        ("LN", True, 0, 0, 0),
        ("US", False, 1, 1, 1),
    ]
    builds = store, Store.open(spark, report.counts["store"])
    assert all(
        build.version(tables.PRICES) == raw_version and build.has(tables.FINGERPRINTS)
        for build in builds
    )


def test_diff_builds_ignores_rounding_error_and_row_order(spark, make_store):
    old_store = make_store(
        dim_asset=[asset(A)], raw_price_daily=bars(A, "2024-01-30", [1.0, 1.1, 1.3])
    )
    new_store = Store.branch(spark)
    with pytest.raises(ValueError, match="no cleaned layer"):
        comparison.diff_builds(new_store, old_store.root.location)
    reversed_df = layers.clean_prices(old_store).rows.orderBy("date", ascending=False)
    new_store.replace(
        tables.CLEAN_PRICES,
        reversed_df.selectExpr(
            "* EXCEPT (log_return)", "log_return + 1e-13 AS log_return"
        ),
    )
    report = comparison.diff_builds(new_store, old_store.root.location)
    assert (report.counts["rows"], report.counts["months_compared"]) == (0, 2)
