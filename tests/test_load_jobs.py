"""Tests for the load jobs: scoping, load logs, idempotency and failure recovery."""

import json
from hashlib import sha256

import pytest

from panelwright import Store, tables
from panelwright.plans import histories, ingest, prices, series, universe, vintage
from panelwright.queries.definitions import build_sql
from panelwright.settings import DateRange
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.samples import (
    Stopped,
    asset,
    make_load_log_row,
    make_bar,
    day,
    make_exchange,
    make_payload,
)

A = "US:A:equity"
B = "US:B:etf"
BANNED = "XB:C:equity"
EXCHANGES = [
    make_exchange("US", tier=1, country_iso2="US"),
    make_exchange("XB", is_blacklisted=True),
]


def _make_price_entries(*dates, close=1):
    return [{"date": date, "close": close} for date in dates]


@pytest.fixture
def campaign(make_store):
    return make_store(
        dim_exchange=EXCHANGES,
        dim_asset=[asset(A), asset(B), asset(BANNED)],
        raw_price_daily=[make_bar(A, "2024-01-02", 9.0)],
        landed_payload=[
            make_payload(1, "prices", A, {"error": "limit"}),
            make_payload(
                2,
                "prices",
                A,
                [
                    *_make_price_entries("2024-01-02", "2024-01-03", "1984-12-31"),
                    *_make_price_entries("2024-01-03", "x", close=2),
                ],
            ),
            make_payload(3, "prices", A, _make_price_entries("2024-01-04")),
            make_payload(4, "prices", B, []),
            make_payload(
                5, "prices", BANNED, _make_price_entries("2024-01-05", "2024-02-05")
            ),
            make_payload(6, "splits", A, []),
            make_payload(
                7,
                "dividends",
                A,
                [
                    {"date": "2024-01-03", "value": value}
                    for value in (1, "1.0", 2, None)
                ],
            ),
        ],
    )


def test_backfill_logs_each_attempt_and_retries_only_incomplete_assets(campaign):
    first_run = histories.backfill_prices(campaign)
    assert_rows_equal(
        first_run.rows.select("asset_id", "date", "close"),
        [(A, day("2024-01-03"), 1.0)],
    )
    assert first_run.counts == {
        "added": 1,
        "attempts": 3,
        "ok": 1,
        "failed": 1,
        "no_data": 1,
        "rejected_records": 1,
        "skipped": 0,
    }

    second_run = histories.backfill_prices(campaign)
    assert (second_run.counts["added"], second_run.counts["skipped"]) == (0, 1)
    assert_rows_equal(
        campaign.read(tables.LOAD_LOG).select("asset_id", "status", "record_count"),
        [(A, "failed", 0), (A, "ok", 4), (B, "no_data", 0), (B, "no_data", 0)],
    )
    reloaded = histories.backfill_prices(
        campaign, asset_classes=["equity"], resume=False, after_arrival=2
    )
    assert collect_sorted_rows(reloaded.rows, "date") == [(day("2024-01-04"),)]


def test_explicit_exchange_overrides_blacklist(campaign):
    january = DateRange(day("2024-01-01"), day("2024-01-31"))
    added = histories.backfill_prices(campaign, ["XB"], dates=january).rows
    assert_rows_equal(added.select("asset_id", "date"), [(BANNED, day("2024-01-05"))])


@pytest.mark.parametrize(
    "table", [tables.PRICES, tables.LOAD_LOG], ids=lambda table: table.name
)
def test_interrupted_backfill_logs_nothing_and_recovers_on_rerun(
    campaign, stop_before_publishing, table
):
    stop_before_publishing(table)
    with pytest.raises(Stopped):
        histories.backfill_prices(campaign)
    assert campaign.read(tables.LOAD_LOG).isEmpty()
    assert histories.backfill_prices(campaign).counts["ok"] == 1
    assert collect_sorted_rows(campaign.read(tables.PRICES), "day(date)", "close") == [
        (2, 9.0),
        (3, 1.0),
    ]


def test_index_backfill_warns_when_universe_has_no_indices(campaign, caplog):
    assert histories.backfill_index_prices(campaign).counts["attempts"] == 0
    assert "no instrument on ['INDX']" in caplog.text


def test_load_all_feeds_chains_steps_and_resumes_after_failure(
    campaign, stop_before_publishing
):
    stop_before_publishing(tables.DIVIDENDS)
    with pytest.raises(Stopped):
        ingest.load_all_feeds(campaign, tier=4, run_id="nightly")
    ingest.load_all_feeds(campaign, tier=4, run_id="nightly")

    assert collect_sorted_rows(
        campaign.read(tables.DIVIDENDS), "asset_id", "value"
    ) == [(A, 1.0), (A, 2.0)]
    assert_rows_equal(
        campaign.read(tables.LOAD_LOG).select("data_type", "status", "record_count"),
        [
            ("prices", "failed", 0),
            ("prices", "ok", 4),
            ("prices", "no_data", 0),
            ("splits", "ok", 0),
            ("dividends", "ok", 4),
        ],
    )


def test_load_all_feeds_row_counts_match_sql_definitions_run_in_sequence(
    spark, data_dir
):
    store = Store.branch(spark, data_dir)
    row_counts = {
        name: counts
        for name, *counts in collect_sorted_rows(ingest.load_all_feeds(store).rows)
    }

    is_allowed = "exchange_code NOT IN (SELECT exchange_code FROM dim_exchange WHERE is_blacklisted)"
    eligible_assets_sql = f"""SELECT asset_id FROM dim_asset WHERE exchange_code IN ('INDX', 'GBOND')
              OR (asset_class IN ('equity', 'etf') AND exchange_code NOT IN ('FOREX', 'CC') AND {is_allowed})"""
    upstream_ctes = f"""
        WITH dim_asset AS ({build_sql("build_universe")}),
        bars AS (SELECT * FROM ({build_sql("unloaded_bars")}) WHERE asset_id IN ({eligible_assets_sql})),
        meta_download_log AS (
            SELECT asset_id, data_type, status FROM main.meta_download_log
            UNION ALL SELECT source_key, 'prices', 'ok' FROM ({build_sql("array_payloads")})
            WHERE data_type = 'prices' AND len(items) > 0 AND source_key IN ({eligible_assets_sql}))"""
    added_rows_sql = {
        "dim_asset": "dim_asset WHERE outcome = 'new'",
        "raw_price_daily": "bars",
        "raw_split": f"({build_sql('load_splits')})",
        "raw_dividend": f"({build_sql('load_dividends')})",
        "raw_fx_daily": f"({build_sql('load_fx_rates')})",
        "raw_macro_indicator": f"({build_sql('load_macro')})",
    }
    expected = {
        name: run_sql(f"{upstream_ctes} SELECT count(*) FROM {source_sql}", data_dir)[
            1
        ][0][0]
        for name, source_sql in added_rows_sql.items()
    }
    expected["factor_return"] = series.load_factors(
        Store.branch(spark, data_dir)
    ).counts["added"]
    for table in ingest.LOADED_TABLES:
        total = store.read(table).count()
        assert expected[table.name] > 0
        assert row_counts[table.name] == [
            total - expected[table.name],
            expected[table.name],
            total,
        ]


def test_universe_upsert_preserves_fields_missing_from_symbol_lists(
    make_store, tmp_path
):
    active_symbols = [
        {"Code": "A", "Type": "Common Stock", "Name": "Renamed", "Isin": ""},
        {"Code": "N", "Type": "ETF"},
    ]
    store = make_store(
        dim_exchange=EXCHANGES,
        dim_asset=[
            asset(
                A,
                isin="US0000000101",
                first_seen=day("2020-01-01"),
                venue="NYSE",
                is_active=False,
            ),
            asset(B),
        ],
        landed_payload=[
            make_payload(1, "symbols_active", "page-0", active_symbols),
            make_payload(
                2,
                "symbols_delisted",
                "page-0",
                [{"Code": "A", "Type": "Fund"}, {"Code": "D"}],
            ),
            make_payload(3, "symbols_active", "page-0", "<html>", exchange_code="NW"),
            make_payload(
                4, "symbols_delisted", "page-0", [{"Code": "Z"}], exchange_code="NW"
            ),
            make_payload(
                5, "symbols_active", "page-0", [{"Code": "LOW"}], exchange_code="XB"
            ),
        ],
    )
    registry = tmp_path / "exchanges.json"
    registry.write_text(
        json.dumps(
            [
                make_exchange("US", tier=2),
                make_exchange("NW", tier=2),
                make_exchange("XB"),
                make_exchange("FAR", tier=3),
            ]
        )
    )
    report = universe.build_universe(store, tier=2, registry=str(registry))

    assert report.counts == {
        "rows": 4,
        "active": 2,
        "delisted": 1,
        "total": 3,
        "new": 2,
        "updated": 1,
    }
    assert [collect_sorted_rows(df) for df in report.details.values()] == [[("NW",)]]
    assert_rows_equal(
        store.read(tables.EXCHANGES).select("exchange_code", "tier"),
        [("US", 1), ("XB", None), ("NW", 2)],
    )
    merged = store.read(tables.ASSETS)
    assert_rows_equal(
        merged.filter("ticker = 'A'").select(
            "name", "isin", "first_seen", "venue", "is_active"
        ),
        [("Renamed", "US0000000101", day("2020-01-01"), "NYSE", True)],
    )
    universe.build_universe(store, tier=2)
    assert_rows_equal(store.read(tables.ASSETS), merged)


def test_fundamentals_reload_replaces_snapshots_and_keeps_first_reported_values(
    make_store, stop_before_publishing
):
    def make_document(sector, cash, trades):
        statements = {
            "Cash_Flow": {"yearly": {"2023-12-31": {"cash": cash, "junk": "n/a"}}}
        }
        return {
            "General": {"Sector": sector},
            "Financials": statements,
            "InsiderTransactions": trades,
        }

    store = make_store(
        dim_asset=[asset(A)],
        landed_payload=[
            make_payload(
                1,
                "fundamentals",
                A,
                make_document("Food", 5, [{"date": "2024-01-02"}] * 2),
            ),
            make_payload(2, "fundamentals", A, make_document("Mining", 6, [])),
        ],
    )
    stop_before_publishing(tables.PROFILES)
    with pytest.raises(Stopped):
        histories.load_fundamentals(store)
    assert store.read(tables.LOAD_LOG).isEmpty()

    report = histories.load_fundamentals(store)
    assert collect_sorted_rows(
        report.rows, "arrival", "record_count", "n_rejected"
    ) == [(1, 4, 1)]
    assert store.read(tables.INSIDER_TRADES).count() == 2

    histories.load_fundamentals(store, resume=False, after_arrival=1)
    assert collect_sorted_rows(store.read(tables.PROFILES), "sector") == [("Mining",)]
    assert collect_sorted_rows(store.read(tables.STATEMENTS), "value") == [(5.0,)]
    assert store.read(tables.INSIDER_TRADES).isEmpty()


def test_bulk_update_filters_by_date_and_reports_failed_files(make_store):
    store = make_store(
        dim_asset=[asset(A, is_active=False), asset("US:A:fund")],
        landed_payload=[
            make_payload(
                1,
                "bulk_prices",
                "2024-01-02/page-0",
                [{"code": code, "date": "2024-01-02"} for code in ("A", "a")],
            ),
            make_payload(2, "bulk_prices", "2024-01-02/page-1", None),
            make_payload(
                3,
                "bulk_prices",
                "2024-01-03/page-0",
                [{"code": "A", "date": "2024-01-03"}],
            ),
        ],
    )
    report = prices.bulk_update_prices(store, ["US"], day("2024-01-02"))
    assert collect_sorted_rows(report.rows, "asset_id") == [("US:A:fund",)]
    assert collect_sorted_rows(report.details["Bars per exchange"]) == [("US", 2, 1)]
    assert collect_sorted_rows(report.details["Failed files"], "arrival") == [(2,)]
    assert collect_sorted_rows(prices.bulk_update_prices(store).rows, "day(date)") == [
        (3,)
    ]


@pytest.mark.parametrize(
    "job",
    [
        prices.merge_staged_prices,
        series.load_fx_rates,
        series.load_factors,
        series.load_macro,
        ingest.record_manifest,
    ],
    ids=lambda job: job.__name__,
)
def test_load_job_is_idempotent(spark, data_dir, job):
    store = Store.branch(spark, data_dir)
    assert job(store).counts["added"] > 0
    second_run = job(store)
    assert second_run.counts["added"] == 0
    assert all(title in second_run.render() for title in second_run.details)


def test_legacy_migration_registers_exchange_and_counts_rejected_rows(make_store):
    store = make_store(
        landed_payload=[
            make_payload(
                1,
                "legacy_dividends",
                "d.csv",
                "ticker,date,value\nA,2024-01-02,1\nA,2024-01-02,\n",
            )
        ]
    )
    first_run = ingest.migrate_legacy_csv(store)
    second_run = ingest.migrate_legacy_csv(store)
    assert first_run.counts["raw_dividend"] == {"added": 1, "rejected": 1}
    assert second_run.rows.isEmpty()
    assert collect_sorted_rows(store.read(tables.EXCHANGES), "exchange_code") == [
        ("US",)
    ]


def test_legacy_migration_keeps_first_duplicate_across_file_splits(
    make_store, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f"{n},2024-01-02,T{n % 250},12.9" for n in range(1000)]
    (tmp_path / "prices.csv").write_text(
        "\n".join(["close,date,ticker,volume", *lines, "1,2024-02-30,T0,1"])
    )
    (tmp_path / "universe.csv").write_text(
        'Code,Type,Name\nT0,ETF,"Alder ""A"", Inc."\n'
    )
    store = make_store()
    report = ingest.migrate_legacy_csv(store, str(tmp_path))
    assert report.counts["raw_price_daily"] == {"added": 250, "rejected": 1}
    assert_rows_equal(
        store.read(tables.PRICES).select(
            "asset_id", "close", "adjusted_close", "volume"
        ),
        [(f"US:T{n}:equity", float(n), None, 12) for n in range(250)],
    )
    assert collect_sorted_rows(store.read(tables.ASSETS), "asset_id", "name") == [
        ("US:T0:etf", 'Alder "A", Inc.')
    ]


def test_purge_requires_confirmation_and_blacklisting_and_recovers_from_failure(
    make_store, stop_before_publishing
):
    store = make_store(
        dim_exchange=[*EXCHANGES, make_exchange("XE", is_blacklisted=True)],
        dim_asset=[asset(A), asset(BANNED)],
        raw_price_daily=[
            make_bar(asset_id, "2024-01-02", 1.0)
            for asset_id in (A, BANNED, "XB:STRAY:equity")
        ],
        meta_download_log=[
            make_load_log_row(asset_id, "prices")
            for asset_id in (A, BANNED, "XE:E:equity")
        ],
    )
    assert universe.purge_exchanges(store).counts == {"bars_to_delete": 1}
    assert universe.purge_exchanges(store, ["US"], confirm=True).counts == {
        "bars_deleted": 0
    }
    assert store.read(tables.PRICES).count() == 3

    stop_before_publishing(tables.PRICES)
    with pytest.raises(Stopped):
        universe.purge_exchanges(store, confirm=True)
    assert universe.purge_exchanges(store, confirm=True).counts == {"bars_deleted": 1}
    assert collect_sorted_rows(store.read(tables.PRICES), "asset_id") == [
        (A,),
        ("XB:STRAY:equity",),
    ]
    assert collect_sorted_rows(store.read(tables.LOAD_LOG), "exchange_code") == [
        ("US",),
        ("XE",),
    ]


def test_large_failed_file_report_is_saved_in_full(spark, make_store):
    store = make_store(
        landed_payload=[make_payload(n, "bulk_prices", "day", "") for n in range(600)]
    )
    report = prices.bulk_update_prices(store)
    assert (
        spark.read.parquet(report.render().split("All 600 rows are in ")[1]).count()
        == 600
    )


def test_bootstrap_registry_infers_exchanges_from_symbol_lists(make_store):
    def make_symbol(code, country, currency):
        return {"Code": code, "Country": country, "Currency": currency}

    store = make_store(
        landed_payload=[
            make_payload(
                1,
                "symbols_active",
                "0",
                [
                    make_symbol("A", "US", "USD"),
                    make_symbol("B", "CA", ""),
                    make_symbol("", "US", "X"),
                ],
            ),
            make_payload(
                2,
                "symbols_delisted",
                "0",
                [make_symbol("A", "", "CAD"), make_symbol("D", None, "CAD")],
            ),
            make_payload(3, "symbols_active", "0", [], exchange_code="NEW"),
            make_payload(
                4,
                "symbols_active",
                "0",
                [make_symbol("OIL", "GB", "GBP")],
                exchange_code="COMM",
            ),
            make_payload(5, "symbols_active", "0", "<html>", exchange_code="BAD"),
            make_payload(
                6,
                "symbols_delisted",
                "0",
                [make_symbol("Z", "FR", "EUR")],
                exchange_code="BAD",
            ),
        ]
    )
    for new_exchanges in (3, 0):
        report = universe.bootstrap_registry(store)
        assert report.counts == {"new_exchanges": new_exchanges, "instruments": 3}
        assert_rows_equal(
            report.rows,
            [
                ("US", "CA", "CAD", 4, 3, 2),
                ("NEW", "XX", None, 0, 0, 0),
                ("COMM", "XX", "USD", 1, 0, 0),
            ],
        )
    assert [collect_sorted_rows(df) for df in report.details.values()] == [[("BAD",)]]


def test_pinned_build_records_lineage_and_is_reproducible_after_later_vintage(
    make_store,
):
    history = _make_price_entries("2024-01-02", "2024-01-03")
    daily = [
        {"code": "A", **entry}
        for entry in _make_price_entries("2024-01-03", "2024-01-04", close=2)
    ]
    history, daily = (
        [{**entry, "adjusted_close": 1} for entry in bars] for bars in (history, daily)
    )
    store = make_store(
        dim_exchange=EXCHANGES,
        dim_asset=[asset(A), asset(B)],
        raw_price_daily=[make_bar(A, "2024-01-02", 9.0)],
        landed_payload=[
            make_payload(5, "prices", A, history),
            make_payload(6, "bulk_prices", "d", daily, vintage_id="v002"),
        ],
    )
    first_run = vintage.build_from_vintage(store, "v002")
    digests = [
        sha256(json.dumps(body).encode()).hexdigest() for body in (history, daily)
    ]
    assert_rows_equal(
        first_run.rows.selectExpr(
            "day(date)", "close", "arrival", "vintage_id", "response_sha256"
        ),
        [
            (2, 9.0, None, None, None),
            (3, 1.0, 5, "v001", digests[0]),
            (4, 2.0, 6, "v002", digests[1]),
        ],
    )
    later_payload = (
        store.read(tables.PAYLOADS)
        .filter("arrival = 5")
        .drop("arrival", "source_key", "vintage_id")
    )
    store.append(
        tables.PAYLOADS,
        later_payload.selectExpr(
            "*", "1 AS arrival", f"'{B}' AS source_key", "'v003' AS vintage_id"
        ),
    )
    second_run = vintage.build_from_vintage(store, "v002")
    assert (first_run.counts["reproduced"], second_run.counts["reproduced"]) == (
        None,
        True,
    )
    assert_rows_equal(second_run.rows, first_run.rows)
    with pytest.raises(ValueError, match="campaign after v001"):
        vintage.build_from_vintage(store, "v001")
