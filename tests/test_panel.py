"""Tests for price cleaning, returns, betas and quality scores against hand-computed values."""

import numpy as np
import pandas as pd
import pytest

from panelwright import Datasets, tables
from panelwright.operators import currency
from panelwright.plans import audits, builds, layers, prices, research
from panelwright.plans.freshness import is_current
from panelwright.settings import BetaSettings, Settings
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    Stopped,
    asset,
    make_bar,
    bars,
    day,
    make_factor,
    make_fx_rate,
    generate_weekdays,
)

A = "US:A:equity"
B = "US:B:equity"
LONDON = "LN:C:equity"
SHORT_WINDOWS = Settings(
    betas=BetaSettings(vol_window=23, vol_min_obs=10, corr_window=61, corr_min_obs=40)
)


def _prices_from_returns(returns):
    return [float(price) for price in 50 * np.cumprod(1 + np.asarray(returns))]


def _make_market_factors(returns, **overrides):
    return [
        make_factor("mkt_rf", date, float(r), **overrides)
        for date, r in zip(generate_weekdays("2019-01-01", len(returns)), returns)
    ]


def test_returns_span_dropped_bars_and_flagged_rows_are_retained(make_store):
    closes_by_asset = {
        A: [100.0, None, 0.0, float("inf"), 110.0],
        B: [10.0, 30.0, 91.0],
        LONDON: [50.0, 99_999.0, 50.0],
    }
    price_rows = [
        row
        for asset_id, closes in closes_by_asset.items()
        for row in bars(asset_id, "2024-01-01", closes)
    ]
    store = make_store(
        dim_asset=map(asset, closes_by_asset),
        raw_price_daily=[*price_rows, make_bar("US:STRAY:equity", "2024-01-01", 1.0)],
    )
    report = layers.clean_prices(store)
    assert report.counts == {"rows": 8, "clean": 6, "extreme": 1, "sentinel": 1}
    assert_rows_equal(
        report.rows.where("daily_return > 0").select(
            "asset_id", "daily_return", "return_flag"
        ),
        [
            (A, 0.1, "clean"),
            (B, 2.0, "clean"),
            (B, 61 / 30, "extreme"),
            (LONDON, 1998.98, "sentinel"),
        ],
    )


def test_exchange_rebuild_preserves_other_exchanges_and_clears_empty_exchange(
    make_store,
):
    store = make_store(
        dim_asset=[asset(A), asset(LONDON)],
        raw_price_daily=[
            make_bar(A, "2024-01-02", 1.0),
            make_bar(LONDON, "2024-01-02", 1.0),
        ],
        raw_price_staging=[
            make_bar(asset_id, "2024-01-03", 2.0, arrival=n)
            for n, asset_id in enumerate((A, LONDON))
        ],
    )
    layers.clean_prices(store)
    for _ in range(2):
        layers.refresh_exchange(store, "US")
    assert collect_sorted_rows(store.read(tables.CLEAN_PRICES), "asset_id") == [
        (LONDON,),
        (A,),
        (A,),
    ]

    store.replace(tables.PRICES, store.read(tables.PRICES).limit(0))
    layers.clean_prices(store, ["US"])
    assert collect_sorted_rows(store.read(tables.CLEAN_PRICES), "asset_id") == [
        (LONDON,)
    ]


def test_partial_or_stale_layer_does_not_drop_rows_downstream(make_store):
    store = make_store(
        dim_asset=[asset(A), asset(LONDON)],
        raw_price_daily=[
            make_bar(A, "2024-01-02", 1.0),
            make_bar(LONDON, "2024-01-02", 1.0),
        ],
        raw_price_staging=[make_bar(LONDON, "2024-02-01", 2.0, arrival=1)],
    )
    layers.clean_prices(store, ["US"])
    assert is_current(store, tables.CLEAN_PRICES, exchanges=["US"]) and not is_current(
        store, tables.CLEAN_PRICES
    )
    for derived_df in (Datasets(store).histories, Datasets(store).listings):
        assert collect_sorted_rows(derived_df, "asset_id") == [(LONDON,), (A,)]

    layers.clean_prices(store)
    assert is_current(store, tables.CLEAN_PRICES)
    prices.merge_staged_prices(store)
    profile_df = layers.build_panel(store).details["Panel"]
    assert collect_sorted_rows(profile_df, "exchange_code", "n_rows", "n_assets") == [
        ("(all)", 3, 2),
        ("LN", 2, 1),
        ("US", 1, 1),
    ]


def test_jobs_log_metrics_automatically(make_store, caplog):
    store = make_store(
        dim_asset=[asset(A)], raw_price_daily=bars(A, "2024-01-05", [1.0, 2.5])
    )
    with caplog.at_level("INFO", "panelwright"):
        research.price_history(store, A, day("2024-01-01"))
        layers.build_calendar(store)
    assert (
        "n_rows=2, first_date=2024-01-05, last_date=2024-01-08, latest_close=2.5"
        in caplog.text
    )
    assert "| US | 2024-01-05 | 2024-01-08 | 4 | 2 |" in caplog.text


def test_gbx_uses_gbp_rate_and_missing_fx_rate_yields_null(make_store):
    quotes = {"GBP": (1.25, 1.30), "EUR": (1.0, 1.1)}
    datasets = Datasets(
        make_store(
            dim_asset=[asset(LONDON, currency="GBX"), asset(A, currency="ISK")],
            raw_price_daily=[
                *bars(LONDON, "2024-01-30", [100.0, 110.0, 121.0]),
                *bars(A, "2024-01-30", [1.0, 2.0]),
            ],
            raw_fx_daily=[
                make_fx_rate(code, f"2024-01-0{n + 1}", close)
                for code in quotes
                for n, close in enumerate(quotes[code])
            ],
        )
    )
    converted_df = currency.with_currency_returns(
        datasets.monthly_returns, datasets.clean_fx
    )
    assert_rows_equal(
        converted_df.selectExpr(
            "asset_id", "month(month)", "return_local", "return_usd", "return_eur"
        ),
        [
            (LONDON, 1, 0.1, 0.144, 0.04),
            (LONDON, 2, 0.0, None, None),
            (A, 1, 1.0, None, None),
        ],
    )


def test_beta_is_one_for_market_and_undefined_for_constant_price(make_store):
    returns = np.random.default_rng(1).normal(0, 0.01, 800)
    datasets = Datasets(
        make_store(
            dim_asset=[asset(A), asset(B)],
            raw_price_daily=[
                *bars(A, "2019-01-01", _prices_from_returns(returns)),
                *bars(B, "2019-01-01", [7.0] * 800),
            ],
            factor_return=[
                *_make_market_factors(returns),
                *_make_market_factors(-returns, model="FF5"),
            ],
        )
    )
    first_beta_date = generate_weekdays("2019-01-01", 753)[-1]
    correlations_df = datasets.daily_risk.where("rho_im IS NOT NULL")
    assert collect_sorted_rows(correlations_df, "min(date)", "count(*)") == [
        (first_beta_date, 48)
    ]
    assert_rows_equal(
        datasets.monthly_betas.select("asset_id", "beta_local", "rho_im"),
        [(A, 1.0, 1.0)] * 3,
    )


def test_betas_with_custom_windows_match_pandas_and_recover_from_sentinel_price(
    make_store,
):
    rng = np.random.default_rng(2)
    market_returns = pd.Series(
        rng.normal(0, 0.01, 300), pd.to_datetime(generate_weekdays("2019-01-01", 300))
    )
    closes = pd.Series(
        _prices_from_returns(1.5 * market_returns + rng.normal(0, 0.01, 300)),
        market_returns.index,
    )
    closes.iloc[70] = 999_999.99
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=bars(A, "2019-01-01", list(closes)),
        factor_return=_make_market_factors(market_returns),
    )

    asset_returns = closes.pct_change()
    asset_log_3d, market_log_3d = (
        np.log1p(series).rolling(3).sum() for series in (asset_returns, market_returns)
    )
    asset_vol, market_vol = (
        s.rolling(23, 10).apply(lambda window: window.std())
        for s in (asset_returns, market_returns)
    )
    expected_betas = (
        (
            0.6
            * asset_log_3d.rolling(61, 40).corr(market_log_3d)
            * asset_vol
            / market_vol
            + 0.4
        )
        .resample("MS")
        .last()
        .dropna()
    )
    actual_df = Datasets(store, SHORT_WINDOWS).monthly_betas.select(
        "month", "beta_local"
    )
    assert_rows_equal(
        actual_df, [(month.date(), value) for month, value in expected_betas.items()]
    )


def test_month_keeps_last_valid_beta_when_price_goes_stale(make_store):
    returns = np.random.default_rng(3).normal(0, 0.01, 200)
    closes = _prices_from_returns(returns[:70])
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=bars(A, "2019-01-01", closes + closes[-1:] * 130),
        factor_return=_make_market_factors(returns),
    )
    datasets = Datasets(store, SHORT_WINDOWS)
    last_date_with_price_change_in_window = generate_weekdays("2019-01-01", 72 + 60)[-1]
    assert_rows_equal(
        datasets.monthly_betas.selectExpr("max(month)", "max_by(beta_local, month)"),
        [(last_date_with_price_change_in_window.replace(day=1), 0.4)],
    )


def test_risk_free_rate_is_deduplicated_by_date(make_store):
    rates = [
        make_factor("rf", date, 0.0001, model=model)
        for date in generate_weekdays("2024-01-01", 20)
        for model in ("FF3", "FF5")
    ]
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=bars(A, "2024-01-01", [1.0, 4.0]),
        factor_return=rates,
    )
    panel_df = layers.build_panel(store, ["US"]).rows
    assert_rows_equal(
        panel_df.select(
            "excess_return_local", "excess_return_usd", "data_quality_flag"
        ),
        [(2.998, 2.998, "no_beta")],
    )


def test_settings_reject_min_obs_larger_than_window():
    with pytest.raises(ValueError):
        BetaSettings(vol_window=100, vol_min_obs=120)


def test_quality_scores_for_half_complete_history(make_store):
    sessions = [
        timestamp.date() for timestamp in pd.date_range("2024-01-01", periods=202)
    ]
    price_rows = [
        make_bar(A, date, 10.0 if n < 50 else 40.0)
        for n, date in enumerate(sessions[:201:2])
    ]
    store = make_store(
        dim_asset=[asset(A), asset(B)],
        raw_price_daily=[*price_rows, *(make_bar(B, date, None) for date in sessions)],
    )
    report = layers.score_quality(store, as_of=day("2024-07-29"))
    expected_scores = {
        "completeness": 0.5,
        "consistency": 0.99,
        "timeliness": 0.8,
        "accuracy": 1.0,
        "depth": 0.1,
        "total": 0.7275,
    }
    assert_rows_equal(report.rows.select("dimension", "score"), expected_scores.items())
    assert report.counts["median_total"] == 0.7275


@pytest.mark.parametrize(
    ("faults", "verdict"),
    [(100, "PASS"), (101, "FAIL\n- nonpositive_adjusted_close: 101")],
)
def test_audit_tolerates_up_to_100_nonpositive_prices(make_store, faults, verdict):
    store = make_store(
        dim_asset=[asset(A), asset(LONDON)],
        raw_price_daily=[
            *bars(A, "2024-01-01", [0.0] * faults),
            make_bar(LONDON, "2024-01-01", None),
        ],
    )
    report = audits.audit_store(store, ["US"])
    report_text = store.root.read_text(
        report.counts["report"].removeprefix(store.root.path(""))
    )
    assert report_text.split("## Verdict\n\n")[1].startswith(verdict)
    assert all(
        f"## {title}" in report_text
        for title in ("Tables", "Universe", "Currencies", "Panel", "Quality scores")
    )
    assert report.rows.count() == 16


def test_restarted_build_skips_completed_stages(make_store, stop_before_publishing):
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=[
            make_bar(A, "2024-01-05", 1.0),
            make_bar(A, "2024-01-09", 1.5),
        ],
    )
    raw_folders = store.folders_in_use(tables.PRICES)
    stop_before_publishing(tables.CLEAN_FX)
    with pytest.raises(Stopped):
        builds.rebuild_database(store, run_id="weekly")
    clean_folders = store.folders_in_use(tables.CLEAN_PRICES)

    assert_rows_equal(
        builds.rebuild_database(store, run_id="weekly").rows,
        [("US", 5, 2, 2, 1, 0, 6, 0.5, None)],
    )
    assert (
        store.folders_in_use(tables.PRICES),
        store.folders_in_use(tables.CLEAN_PRICES),
    ) == (raw_folders, clean_folders)


def test_price_outlier_does_not_affect_volatility_after_leaving_window(make_store):
    rng = np.random.default_rng(7)
    closes = _prices_from_returns(rng.choice([0.9, -0.5, 0.01], 120))
    closes_with_outlier = [*closes[:5], 1e25, *closes[6:]]
    store = make_store(
        dim_asset=[asset(A), asset(B)],
        raw_price_daily=[
            *bars(A, "2019-01-01", closes),
            *bars(B, "2019-01-01", closes_with_outlier),
        ],
        factor_return=_make_market_factors(rng.normal(0, 0.01, 120)),
    )
    post_outlier_df = Datasets(store, SHORT_WINDOWS).daily_risk.where(
        f"date >= DATE '{generate_weekdays('2019-01-01', 30)[-1]}'"
    )
    volatilities = [
        sigma
        for _, _, sigma in collect_sorted_rows(
            post_outlier_df, "asset_id", "date", "sigma_i"
        )
    ]
    assert len(volatilities) == 2 * 91
    assert volatilities[:91] == volatilities[91:]
