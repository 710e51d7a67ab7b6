"""Tests for the incremental end-of-day refresh."""

import duckdb
import pytest

from panelwright import Store, tables
from panelwright.plans.refresh import refresh_database
from panelwright.queries.definitions import build_sql
from tests.compare import (
    assert_matches_definition,
    assert_rows_equal,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import Stopped, asset, make_bar, make_payload

A, LONDON = "US:A:equity", "LN:C:equity"
SQL_DEFINITIONS = {
    tables.CALENDAR: "trading_calendar",
    tables.CLEAN_PRICES: "clean_prices",
    tables.QUALITY_SCORES: "quality_scores",
    tables.PANEL: "monthly_panel",
}


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    new_bars_sql = f"({build_sql('bulk_update_prices')})"
    connection = duckdb.connect()
    for table in tables.SOURCE_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    for table in tables.SOURCE_TABLES:
        union_clause = (
            f"UNION ALL BY NAME FROM {new_bars_sql}" if table == tables.PRICES else ""
        )
        connection.sql(
            f"COPY (FROM {table.name} {union_clause}) TO '{tmp_path / table.name}.parquet'"
        )

    store = Store.branch(spark, data_dir)
    report = refresh_database(store)
    for table, query_name in SQL_DEFINITIONS.items():
        assert_matches_definition(store.read(table), query_name, str(tmp_path))
    added_counts_sql = f"""SELECT asset_id, date_trunc('month', date)::DATE, count(*) FROM {new_bars_sql}
        WHERE close > 0 AND adjusted_close > 0 GROUP BY ALL"""
    added_counts_df = report.rows.filter("n_added_bars > 0").select(
        *tables.PANEL.key, "n_added_bars"
    )
    assert_rows_equal(added_counts_df, run_sql(added_counts_sql, data_dir)[1])
    _, affected_exchanges = run_sql(
        f"SELECT DISTINCT exchange_code FROM {new_bars_sql}", data_dir
    )
    assert_rows_equal(
        report.rows.filter("is_refreshed").select("exchange_code").distinct(),
        affected_exchanges,
    )


def test_failed_refresh_resumes_without_rewriting_other_exchanges(
    make_store, stop_before_publishing
):
    record = {"code": "A", "date": "2024-01-04", "close": 1.5, "adjusted_close": 1.5}
    store = make_store(
        dim_asset=[asset(A), asset(LONDON)],
        raw_price_daily=[
            make_bar(A, "2024-01-02", 1.0),
            make_bar(LONDON, "2024-01-02", 1.0),
        ],
        landed_payload=[make_payload(1, "bulk_prices", "2024-01-04/page-0", [record])],
    )
    stop_before_publishing(tables.CLEAN_PRICES, after_writes=2)
    with pytest.raises(Stopped):
        refresh_database(store)
    assert store.read(tables.PRICES).count() == 3
    initial_folders = {
        table: store.folders_in_use(table)[0] for table in SQL_DEFINITIONS
    }

    columns = ("exchange_code", "return_local", "n_added_bars", "is_refreshed")
    assert collect_sorted_rows(refresh_database(store).rows, *columns) == [
        ("LN", 0.0, 0, False),
        ("US", 0.5, 1, True),
    ]
    for table, row_counts in zip(SQL_DEFINITIONS, ([1, 3], [1, 2], [6, 6], [1, 1])):
        london_folder, us_folder = store.version(table).folders
        assert (
            london_folder.path == initial_folders[table]
            and [london_folder.rows, us_folder.rows] == row_counts
        )

    versions_before_rerun = [store.version(table) for table in SQL_DEFINITIONS]
    rerun_report = refresh_database(store)
    assert (
        rerun_report.counts == {"added": 0, "touched": []}
        and rerun_report.rows.filter("is_refreshed").isEmpty()
    )
    assert [store.version(table) for table in SQL_DEFINITIONS] == versions_before_rerun


def test_refresh_replaces_only_affected_clean_bars(make_store):
    unchanged_asset = "US:B:equity"
    new_asset = "US:N:equity"
    late_bars = [
        ("A", "2024-01-10", 2.0),
        ("A", "2024-01-20", 0.0),
        ("N", "2024-01-10", 3.0),
    ]
    records = [
        {"code": code, "date": date, "close": close, "adjusted_close": close}
        for code, date, close in late_bars
    ]
    store = make_store(
        dim_asset=[asset(A), asset(unchanged_asset), asset(new_asset)],
        raw_price_daily=[
            make_bar(asset_id, f"2024-01-{n:02d}", 1.0)
            for asset_id in (A, unchanged_asset)
            for n in (2, 3, 15, 16, 25)
        ],
        landed_payload=[make_payload(1, "bulk_prices", "2024-01-25/page-0", records)],
    )
    panel_df = refresh_database(store).rows
    assert collect_sorted_rows(
        panel_df, "asset_id", "trading_days", "n_added_bars"
    ) == [(A, 6, 1), (unchanged_asset, 5, 0), (new_asset, 1, 1)]
    assert [folder.rows for folder in store.version(tables.CLEAN_PRICES).folders] == [
        9,
        3,
    ]
    nonzero_returns_df = store.read(tables.CLEAN_PRICES).filter("daily_return <> 0")
    assert collect_sorted_rows(
        nonzero_returns_df, "asset_id", "day(date)", "daily_return"
    ) == [(A, 10, 1.0), (A, 15, -0.5)]
    assert refresh_database(store).counts == {"added": 0, "touched": []}
