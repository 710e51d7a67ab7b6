"""Entity resolution tests for cases where a ticker is an unreliable key. Companies and identifiers are synthetic."""

import pytest

from panelwright import Datasets, Store, tables
from panelwright.functions.frames import aggregate
from panelwright.operators import identity
from panelwright.plans import identity as identity_jobs
from panelwright.queries import identity as identity_queries
from panelwright.queries.definitions import build_sql
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.samples import (
    asset,
    make_bar,
    bars,
    day,
    make_exchange,
    make_fx_rate,
    write_tables,
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    asset_specs = {
        "US:REUSED:equity": (
            {"isin": "US222222101", "name": "Newcomer"},
            "2020-01-06",
            [5.0, 6.0],
        ),
        "US:BEFORE:equity": (
            {"isin": "US333333101", "name": "Old Name"},
            "2020-01-06",
            [10.0, 11.0],
        ),
        "US:AFTER:equity": (
            {"isin": "US333333101", "name": "New Name"},
            "2020-01-08",
            [22.0, 33.0],
        ),
        "US:VOTING:equity": (
            {"isin": "US444444101", "name": "Twin Class A"},
            "2020-01-06",
            [1.0],
        ),
        "US:SILENT:equity": (
            {"isin": "US555555101", "name": "TWIN, class C"},
            "2020-01-06",
            [1.0],
        ),
        "US:AWAY:equity": (
            {"isin": "GB666666101", "country_domicile": "GB"},
            "2020-01-06",
            [900.0, 900.0, 990.0],
        ),
        "LN:HOME:equity": (
            {"isin": "GB666666101", "country_domicile": "GB", "currency": "GBX"},
            "2020-01-06",
            [4.0, 5.0],
        ),
        "US:PLAIN:equity": ({"name": "No-Code Ltd."}, "2020-01-06", [1.0]),
        "US:NEAR:equity": ({"name": "nocode ltd", "isin": ""}, "2020-04-03", [1.0]),
        "US:FAR:equity": ({"name": "nocode ltd"}, "2020-07-03", [1.0]),
    }
    seed = write_tables(
        tmp_path_factory.mktemp("seed"),
        dim_exchange=[
            make_exchange("US", country_iso2="US"),
            make_exchange("LN", country_iso2="GB"),
        ],
        dim_asset=[
            asset(asset_id, **{"country_domicile": "US", **spec[0]})
            for asset_id, spec in asset_specs.items()
        ],
        raw_price_daily=[
            *bars("US:REUSED:equity", "2015-01-05", [80.0, 40.0]),
            *(
                row
                for asset_id, (_, start, closes) in asset_specs.items()
                for row in bars(asset_id, start, closes)
            ),
        ],
        symbol_history=[
            {
                "asset_id": "US:REUSED:equity",
                "valid_from": day(start),
                "isin": isin,
                "name": name,
                "currency": "USD",
            }
            for start, isin, name in (
                ("2010-01-01", "US111111101", "Failed"),
                ("2019-01-01", "US222222101", "Newcomer"),
            )
        ],
        raw_fx_daily=[make_fx_rate("GBP", "2020-01-01", 1.3)],
    )
    seeded_store = Store(spark, str(tmp_path_factory.mktemp("store")), seed)
    for job in (
        identity_jobs.build_listings,
        identity_jobs.build_entities,
        identity_jobs.build_companies,
    ):
        job(seeded_store)
    return seeded_store


def _collect_ticker_groups(df, member_col, group_col):
    tickers_expr = (
        f"array_join(sort_array(collect_list(split_part({member_col}, ':', 2))), ' ')"
    )
    return sorted(
        tickers
        for _, tickers in collect_sorted_rows(aggregate(df, [group_col], tickers_expr))
    )


def test_entities_merge_renames_and_cross_listings_and_split_reused_tickers(store):
    expected = [
        "AFTER BEFORE",
        "AWAY HOME",
        "FAR",
        "NEAR PLAIN",
        "REUSED",
        "REUSED",
        "SILENT",
        "VOTING",
    ]
    assert (
        _collect_ticker_groups(store.read(tables.ENTITIES), "listing_id", "entity_id")
        == expected
    )
    assert collect_sorted_rows(
        store.read(tables.ENTITY_LINKS), "match_method", "confidence"
    ) == [
        ("isin", 1.0),
        ("isin", 1.0),
        ("name_interval", 0.6),
    ]


def test_share_classes_resolve_to_one_company(store):
    expected = ["BEFORE", "FAR PLAIN", "HOME", "REUSED", "REUSED", "SILENT VOTING"]
    assert (
        _collect_ticker_groups(store.read(tables.COMPANIES), "entity_id", "company_id")
        == expected
    )


def test_entity_returns_span_listings_and_prefer_domestic_listing(store):
    datasets = Datasets(store)
    returns = identity.entity_returns(
        datasets.listings,
        datasets.primary_listings,
        datasets.daily_returns,
        datasets.converter,
    )
    assert_rows_equal(
        returns.filter("entity_return <> 0").selectExpr(
            "split_part(listing_id, ':', 2)", "entity_return"
        ),
        [
            ("REUSED", -0.5),
            ("REUSED", 0.2),
            ("BEFORE", 0.1),
            ("AFTER", 1.0),
            ("AFTER", 0.5),
            ("HOME", 0.25),
            ("AWAY", 0.1),
        ],
    )


def test_entity_links_are_valid_pairs_and_preserve_connected_components(
    spark, data_dir
):
    reference_pairs = set(run_sql(build_sql("linked_listings"), data_dir)[1])
    links = collect_sorted_rows(
        identity_queries.entity_links(spark, data_dir),
        "listing_id",
        "linked_listing_id",
    )

    def find_components(edges):
        groups = []
        for edge in edges:
            overlapping = [group for group in groups if group & set(edge)]
            groups = [group for group in groups if group not in overlapping] + [
                frozenset(edge).union(*overlapping)
            ]
        return set(groups)

    assert links and set(links) <= reference_pairs
    assert find_components(links) == find_components(reference_pairs)


def test_link_count_is_linear_in_listings_sharing_an_isin(spark):
    listings = spark.range(5000).selectExpr(
        "concat('US:T', id, ':equity') AS asset_id",
        "DATE '2020-01-01' + int(id % 7) AS start_date",
        "start_date + 30 AS end_date",
        "concat(asset_id, '@', start_date) AS listing_id",
        "'US000000000' AS isin",
        *(
            f"string(NULL) AS {name}"
            for name in ("name", "country_domicile", "currency")
        ),
    )
    matches = identity.match_listings(listings)
    assert identity.build_entity_links(matches).count() == 4999
    entities = (
        identity.resolve_entities(matches).select("entity_id", "n_listings").distinct()
    )
    assert collect_sorted_rows(entities) == [("US:T0:equity@2020-01-01", 5000)]


@pytest.mark.parametrize(
    ("gap_days", "lengths"), [(3, [2, 1, 1]), (29, [3, 1]), (30, [4])]
)
def test_listing_gap_threshold_is_configurable(make_store, gap_days, lengths):
    prices = [
        make_bar("US:A:equity", date, 1.0)
        for date in ("2024-01-01", "2024-01-04", "2024-01-31", "2024-03-01")
    ]
    datasets = Datasets(
        make_store(dim_asset=[asset("US:A:equity")], raw_price_daily=prices)
    )
    listings = identity.build_listing_intervals(
        datasets.bars, datasets.assets, datasets[tables.SYMBOL_HISTORY], gap_days
    )
    assert [
        n_bars for _, n_bars in collect_sorted_rows(listings, "start_date", "n_bars")
    ] == lengths
