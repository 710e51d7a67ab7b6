"""Tests that a materialised layer is current only for the inputs and settings it was built from."""

import pytest

from panelwright import Datasets, Store, tables
from panelwright.plans import layers, prices
from panelwright.plans.freshness import is_current, find_stale_exchanges
from panelwright.settings import BetaSettings, ScreenSettings, Settings
from tests.compare import collect_sorted_rows
from tests.samples import Stopped, asset, make_bar, bars, day

A, LONDON = "US:A:equity", "LN:C:equity"
CLEAN_PRICES_TABLE = tables.CLEAN_PRICES


def test_new_bar_invalidates_only_its_asset_exchange_and_refresh_is_incremental(
    spark, make_store
):
    relisted_id = "LN:MOVED:equity"
    store = make_store(
        dim_asset=[asset(A), asset(LONDON), asset(relisted_id, exchange_code="US")],
        raw_price_daily=[
            make_bar(asset_id, "2024-01-02", 1.0)
            for asset_id in (A, LONDON, relisted_id)
        ],
        raw_price_staging=[
            make_bar(relisted_id, "2024-01-03", 2.0, arrival=1),
            make_bar("XX:STRAY:etf", "2024-01-03", 2.0, arrival=2),
        ],
    )
    assert find_stale_exchanges(store, CLEAN_PRICES_TABLE) is None
    layers.clean_prices(store)
    prices.merge_staged_prices(store)
    assert (
        find_stale_exchanges(store, CLEAN_PRICES_TABLE)
        == find_stale_exchanges(store, CLEAN_PRICES_TABLE, exchanges=["LN", "US"])
        == ["US"]
    )
    assert Datasets(store, exchanges=["LN"]).is_stored(
        CLEAN_PRICES_TABLE
    ) and not Datasets(store).is_stored(CLEAN_PRICES_TABLE)

    (full_build_path,) = store.folders_in_use(CLEAN_PRICES_TABLE)
    layers.clean_prices(store, ["US"])
    assert [
        (folder.path == full_build_path, folder.rows)
        for folder in store.version(CLEAN_PRICES_TABLE).folders
    ] == [(True, 1), (False, 3)]
    store.compact(tables.PRICES)
    branch = Store.branch(spark, store.root.location)
    assert is_current(store, CLEAN_PRICES_TABLE) and is_current(
        branch, CLEAN_PRICES_TABLE
    )
    branch.replace(tables.ASSETS, branch.read(tables.ASSETS))
    assert (
        is_current(store, CLEAN_PRICES_TABLE)
        and find_stale_exchanges(branch, CLEAN_PRICES_TABLE) is None
    )


def test_stored_flags_are_not_reused_when_screen_settings_change(make_store):
    store = make_store(
        dim_asset=[asset(A)], raw_price_daily=bars(A, "2024-01-02", [1.0, 1.1])
    )
    strict_settings = Settings(screens=ScreenSettings(extreme_return=0.01))
    default_settings = Settings()

    def get_latest_flag(settings):
        return collect_sorted_rows(
            Datasets(store, settings, ["US"]).clean_prices, "date", "return_flag"
        )[-1][1]

    for build_settings in (strict_settings, default_settings):
        layers.clean_prices(store, ["US"], build_settings)
        assert (
            get_latest_flag(strict_settings),
            get_latest_flag(default_settings),
        ) == ("extreme", "clean")
    assert is_current(
        store, CLEAN_PRICES_TABLE, Settings(betas=BetaSettings(beta_prior=0.0)), ["US"]
    )


def test_rows_without_lineage_are_stale(make_store):
    store = make_store(
        dim_asset=[asset(A)], raw_price_daily=bars(A, "2024-01-02", [1.0, 1.1])
    )
    cleaned_df = layers.clean_prices(store).rows
    store.replace(CLEAN_PRICES_TABLE, cleaned_df.limit(1), ["US"])
    assert find_stale_exchanges(store, CLEAN_PRICES_TABLE) == ["US"]


def test_quality_scores_are_stale_when_job_fails_after_write(
    make_store, stop_before_publishing
):
    store = make_store(
        dim_asset=[asset(A)], raw_price_daily=bars(A, "2024-01-02", [1.0, 1.1])
    )
    layers.score_quality(store)
    stop_before_publishing(tables.QUALITY_SCORES, after_writes=2)
    with pytest.raises(Stopped):
        layers.score_quality(store, as_of=day("2024-01-04"))
    assert collect_sorted_rows(
        store.read(tables.QUALITY_SCORES).filter("dimension = 'timeliness'"), "score"
    ) == [(1.0,)]
    assert not is_current(store, tables.QUALITY_SCORES)
