"""Small test cases with hand-computed expected results. All instruments and responses are synthetic."""

from hashlib import sha256

import numpy as np

from panelwright import Datasets, tables
from panelwright.operators import gates, provenance, risk
from panelwright.plans import identity as identity_jobs
from panelwright.plans.ingest import land_files
from panelwright.queries import loads
from panelwright.settings import BetaSettings, Settings
from tests.compare import assert_rows_equal
from tests.samples import (
    asset,
    make_bar,
    bars,
    day,
    make_exchange,
    make_factor,
    make_payload,
    generate_weekdays,
)

A = "US:A:equity"
B = "US:B:equity"
LONDON = "LN:C:equity"


def test_coverage_counts_only_scheduled_sessions_within_instrument_date_range(
    make_store,
):
    store = make_store(
        dim_exchange=[make_exchange("US", holidays=[day("2024-01-30")] * 2)],
        dim_asset=[asset(A), asset(B), asset(LONDON)],
        raw_price_daily=[
            *(
                make_bar(A, dt, 1.0)
                for dt in ("2024-01-25", "2024-01-27", "2024-02-02", "2024-02-05")
            ),
            make_bar(B, "2024-01-27", 1.0),
            *(
                make_bar(LONDON, dt, 1.0)
                for dt in generate_weekdays("2024-01-22", 10)
                if dt != day("2024-01-30")
            ),
        ],
    )
    datasets = Datasets(store)
    coverage = gates.coverage_gates(
        datasets.bars, datasets.assets, datasets[tables.EXCHANGES]
    )
    assert_rows_equal(
        coverage.select(
            "asset_id",
            "n_expected",
            "n_present",
            "completeness",
            "longest_gap",
            "passed",
        ),
        [
            (A, 7, 3, 3 / 7, 4, False),
            (B, 0, 0, None, 0, True),
            (LONDON, 10, 9, 0.9, 1, True),
        ],
    )


def test_vintage_snapshot_keeps_latest_valid_response_and_flags_changes(make_store):
    payloads = [
        *(
            make_payload(n, "prices", A, body, vintage_id=f"v{n}")
            for n, body in enumerate(["[1]", "[", "[2]", "[2]"], 1)
        ),
        make_payload(5, "fundamentals", B, {"error": "busy"}, vintage_id="v3"),
        make_payload(6, "fundamentals", B, "{}", vintage_id="v4"),
    ]
    first_hash, second_hash, document_hash = (
        sha256(body).hexdigest() for body in (b"[1]", b"[2]", b"{}")
    )
    assert_rows_equal(
        provenance.build_vintage_snapshot(
            make_store(landed_payload=payloads).read(tables.PAYLOADS)
        ),
        [
            ("v1", "prices", A, 1, "v1", first_hash, False),
            ("v2", "prices", A, 1, "v1", first_hash, False),
            ("v3", "prices", A, 3, "v3", second_hash, True),
            ("v4", "prices", A, 4, "v4", second_hash, False),
            ("v4", "fundamentals", B, 6, "v4", document_hash, False),
        ],
    )


def test_vendor_revisions_use_only_latest_download_of_each_stored_bar(make_store):
    store = make_store(
        raw_price_daily=bars(A, "2024-01-02", [10.0, 12.0]),
        raw_price_staging=[
            *bars(A, "2024-01-02", [11.0, 13.0, 14.0], arrival=1),
            *[
                make_bar(
                    A, "2024-01-02", 10.0, adjusted_close=9.0, volume=None, arrival=2
                )
            ]
            * 2,
            make_bar(A, "2024-01-03", 12.0, arrival=3),
        ],
    )
    assert_rows_equal(
        provenance.find_vendor_revisions(
            store.read(tables.PRICES), store.read(tables.STAGED_PRICES)
        ),
        [
            (A, day("2024-01-02"), "adjusted_close", 10.0, 9.0, 2),
            (A, day("2024-01-02"), "volume", 100.0, None, 2),
        ],
    )


def test_global_and_regional_betas_use_their_own_market_returns(make_store):
    global_market, us_market, noise = np.random.default_rng(2).normal(0, 0.01, (3, 40))
    returns = global_market + 2 * us_market + noise
    sessions = generate_weekdays("2024-01-01", 40)
    closes = np.cumprod(1 + returns).tolist()
    store = make_store(
        dim_exchange=[make_exchange("US", factor_region="US")],
        dim_asset=[asset(A), asset(LONDON)],
        raw_price_daily=[
            *bars(A, "2024-01-01", closes),
            *bars(LONDON, "2024-01-01", closes),
        ],
        factor_return=[
            make_factor("mkt_rf", dt, value, region=region)
            for region, market in (("Global", global_market), ("US", us_market))
            for dt, value in zip(sessions, market.tolist())
        ],
    )

    def estimate_beta(market):
        log_returns_3d = [
            np.convolve(np.log1p(series), np.ones(3), "valid")[-20:]
            for series in (returns, market)
        ]
        rho = np.corrcoef(log_returns_3d)[0, 1]
        beta = rho * returns[-10:].std() / market[-10:].std()
        return 0.6 * beta + 0.4, beta, rho

    beta_settings = BetaSettings(
        vol_window=10, vol_min_obs=5, corr_window=20, corr_min_obs=10
    )
    datasets = Datasets(store, Settings(betas=beta_settings))
    betas = risk.global_betas(
        datasets.daily_returns, datasets.regions, datasets.market_series, beta_settings
    )
    assert_rows_equal(
        betas.filter("month = DATE '2024-02-01'").drop("month"),
        [
            (A, *estimate_beta(global_market), estimate_beta(us_market)[0]),
            (LONDON, *estimate_beta(global_market), estimate_beta(global_market)[0]),
        ],
    )


def test_share_class_fundamentals_count_once_and_reused_ticker_does_not_merge_companies(
    make_store,
):
    voting_id = f"{A}@2020-01-31"
    nonvoting_id = f"{B}@2020-01-31"
    delisted_id = f"{B}@2015-01-05"
    quarter = {
        "report_date": day("2019-09-30"),
        "period_type": "quarterly",
        "statement_type": "Balance_Sheet",
    }
    store = make_store(
        dim_asset=[asset(A, isin="US444444101"), asset(B, isin="US444444202")],
        symbol_history=[
            {
                "asset_id": B,
                "valid_from": day(valid_from),
                "isin": isin,
                "currency": "USD",
            }
            for valid_from, isin in (
                ("2010-01-01", "US111111101"),
                ("2019-01-01", "US444444202"),
            )
        ],
        raw_price_daily=[
            *bars(B, "2015-01-05", [80.0, 40.0]),
            *bars(A, "2020-01-31", [10.0, 11.0]),
            *bars(B, "2020-01-31", [20.0, 18.0]),
        ],
        raw_fundamental=[
            {"asset_id": asset_id, "line_item": item, "value": value, **quarter}
            for asset_id, shares in ((A, 300.0), (B, 50.0))
            for item, value in (("sharesOutstanding", shares), ("bookEquity", 2000.0))
        ],
    )
    companies = identity_jobs.build_company_panel(store).rows.filter(
        "month = DATE '2020-02-01'"
    )
    assert_rows_equal(
        companies.drop("month"),
        [(voting_id, 2, 2, voting_id, 4000.0, 0.05, 2000.0, 0.5)],
    )
    entities = Datasets(store).entity_panel.filter(f"asset_id = '{B}'")
    assert_rows_equal(
        entities.select(
            "entity_id",
            "month",
            "company_id",
            "return_usd",
            "mktcap_beg",
            "delisting_return",
        ),
        [
            (delisted_id, day("2015-01-01"), delisted_id, -0.5, None, -0.3),
            (nonvoting_id, day("2020-01-01"), voting_id, None, None, None),
            (nonvoting_id, day("2020-02-01"), voting_id, -0.1, 1000.0, None),
        ],
    )


def test_empty_file_is_ingested_as_failed_response(spark, make_store, tmp_path):
    folder = (
        tmp_path
        / "landing area"
        / "vintage_id=v%3A1+"
        / "data_type=prices"
        / "exchange_code=US"
    )
    folder.mkdir(parents=True)
    (folder / "1_US%3AA%3Aequity.json").write_text("")
    (folder / "2_US%3AB%3Aequity.json").write_text(
        '[{"date": "2024-01-02", "close": 1}]'
    )
    (folder / "3_unfinished.json.part").write_text("")
    store = make_store(dim_asset=[asset(A), asset(B)])
    payloads_df = land_files(store, str(tmp_path / "landing area")).rows
    assert_rows_equal(
        payloads_df.select("source_key", "vintage_id", "exchange_code"),
        [(A, "v:1+", "US"), (B, "v:1+", "US")],
    )
    assert_rows_equal(
        loads.payload_load_log(spark, store.root.location).select("status"),
        [("failed",), ("ok",)],
    )
