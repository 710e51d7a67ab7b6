"""Tests for FX conversion routes to USD, using synthetic quotes."""

import math
import random
from itertools import pairwise, permutations

import pytest

from panelwright import Datasets
from panelwright.operators import currency
from panelwright.plans.layers import route_usd_rates
from panelwright.settings import Settings
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import asset, bars, make_fx_rate, generate_weekdays


def _brute_force_routes(quote_date, quotes):
    rates = {
        (quote, base): 1 / close for (base, quote), close in quotes.items()
    } | quotes
    non_usd = {code for pair in quotes for code in pair} - {"USD"}
    for source in non_usd:
        intermediates = (
            via
            for n in range(len(non_usd))
            for via in permutations(sorted(non_usd - {source}), n)
        )
        routes = ((source, *via, "USD") for via in intermediates)
        route = next(
            (route for route in routes if all(hop in rates for hop in pairwise(route))),
            None,
        )
        result = route and (
            math.prod(map(rates.get, pairwise(route))),
            len(route) - 1,
            ">".join(route),
        )
        yield quote_date, source, *(result or [None] * 3)


def test_routes_match_brute_force_shortest_paths(make_store):
    rng, fx_rows, expected = random.Random(3), [], []
    # Compared as concatenated strings, a route through "A" would sort after one through "A1".
    pairs = list(permutations(["USD", "usd", "A", "A1", "EUR", "SEK", "É"], 2))
    for dt in generate_weekdays("2024-01-01", 150):
        quotes = {
            pair: rng.uniform(0.5, 2) for pair in rng.sample(pairs, rng.randrange(11))
        }
        fx_rows += [
            make_fx_rate(base, dt, close, quote)
            for (base, quote), close in quotes.items()
        ]
        fx_rows += [
            make_fx_rate("NOK", dt, 1.0, "NOK"),
            make_fx_rate("ISK", dt, rng.choice([None, 0.0, math.nan])),
        ]
        expected += _brute_force_routes(dt, quotes)
    assert {row[3] for row in expected} >= {None, 1, 2, 3, 4}
    assert_rows_equal(route_usd_rates(make_store(raw_fx_daily=fx_rows)).rows, expected)


def test_empty_quotes_produce_no_rates(make_store):
    assert route_usd_rates(make_store()).counts == {
        "rows": 0,
        "indirect": 0,
        "unreachable": 0,
    }


def test_currency_quoted_only_against_eur_is_converted_when_routing_is_enabled(
    make_store,
):
    asset_id = "ST:A:equity"
    cross_rates = [
        make_fx_rate("EUR", "2024-01-02", 10.0, "SEK"),
        make_fx_rate("SEK", "2024-01-03", 0.2, "EUR"),
    ]
    store = make_store(
        dim_asset=[asset(asset_id, currency="SEK")],
        raw_price_daily=bars(asset_id, "2024-01-02", [50.0, 50.0]),
        raw_fx_daily=[
            *cross_rates,
            make_fx_rate("EUR", "2024-01-02", 1.2),
            make_fx_rate("EUR", "2024-01-03", 1.2),
        ],
    )
    direct = Datasets(store)
    routed = Datasets(store, Settings(route_rates=True))
    assert_rows_equal(
        currency.with_usd_prices(direct.bars, direct.converter).select("close_usd"),
        [(None,), (None,)],
    )
    assert_rows_equal(
        currency.with_usd_prices(routed.bars, routed.converter).select("close_usd"),
        [(6.0,), (12.0,)],
    )
    assert collect_sorted_rows(routed.panel, "return_usd") == [(pytest.approx(1.0),)]
