"""Tests for confidence-scored name links between listings. All firms are fictional."""

import math
import random
import re
from collections import Counter, namedtuple
from datetime import timedelta

import pytest

from panelwright import tables
from panelwright.functions.similarity import WeightedSets
from panelwright.operators.name_links import score_name_links
from panelwright.plans.identity import link_entities
from panelwright.settings import LinkSettings
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import asset, make_bar, day, make_df

SCHEMA = """listing_id string, asset_id string, start_date date, end_date date, isin string, name string,
    country_domicile string, currency string"""
Listing = namedtuple("Listing", [field.split()[0] for field in SCHEMA.split(",")])


def _make_listing(
    index,
    start_offset_days,
    duration_days,
    name,
    isin=None,
    country="US",
    currency="USD",
):
    start = day("1969-06-01") + timedelta(start_offset_days)
    return Listing(
        f"L{index}",
        f"A{index // 2}",
        start,
        start + timedelta(duration_days),
        isin,
        name,
        country,
        currency,
    )


def _brute_force_name_links(listings, settings):
    tokens = {
        listing: set(re.findall(r"[^\W_]+", (listing.name or "").upper()))
        for listing in listings
    }
    token_counts = Counter(
        token for token_set in tokens.values() for token in token_set
    )

    def sum_idf_weights(token_set):
        return sum(
            math.log(1 + len(listings) / token_counts[token]) for token in token_set
        )

    for a, b in (
        (a, b)
        for a in listings
        for b in listings
        if a[-2:] == b[-2:] and None not in a[-2:]
    ):
        gap_days = (b.start_date - a.end_date).days
        if (
            1 <= gap_days <= settings.gap_days
            and tokens[a]
            and (a.isin == b.isin or None in (a.isin, b.isin))
        ):
            similarity = sum_idf_weights(tokens[a] & tokens[b]) / sum_idf_weights(
                tokens[a] | tokens[b]
            )
            if similarity > settings.min_similarity:
                yield a.listing_id, b.listing_id, similarity, gap_days, (
                    "isin" if a.isin and b.isin else "name_interval"
                )


@pytest.mark.parametrize(
    "links", [LinkSettings(), LinkSettings(min_similarity=0.2, gap_days=17)]
)
def test_name_links_match_brute_force_reference(spark, links):
    rng = random.Random(8)
    vocabulary = "Inc inc. Holding Group Bank Ölwerke Alder Birch Cedar 3 Delta Elm Fir-Gum".split()

    def generate_name():
        random_name = " ".join(
            rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(1, 5))
        )
        return rng.choice([None, "--", *["Alder Inc"] * 6, *[random_name] * 12])

    markets = [("US", "USD")] * 6 + [("US", "EUR"), (None, "USD"), ("DE", None)]
    listings = [
        _make_listing(
            n,
            rng.randrange(500),
            rng.randrange(100),
            generate_name(),
            rng.choice([None, "X", "Y"]),
            *rng.choice(markets),
        )
        for n in range(400)
    ]
    actual_rows = collect_sorted_rows(
        score_name_links(make_df(spark, SCHEMA, listings), links=links)
    )
    assert len(actual_rows) > 500
    assert_rows_equal(
        [row[:5] for row in actual_rows], _brute_force_name_links(listings, links)
    )
    assert {row[5] for row in actual_rows if row[4] == "isin"} == {1}
    name_scores = sorted(
        {
            (round(row[2], 9), -row[3], round(row[5], 9))
            for row in actual_rows
            if row[4] != "isin"
        }
    )
    assert all(0 < confidence < 1 for *_, confidence in name_scores)
    assert all(
        a[2] < b[2]
        for n, a in enumerate(name_scores)
        for b in name_scores[n + 1 :]
        if a[1] <= b[1]
    )


def test_high_frequency_name_produces_no_spurious_pairs(spark):
    with_unique_isin = [
        _make_listing(n, n % 2 * 20, 10, "Index Fund", isin=f"I{n}")
        for n in range(20_000)
    ]
    overlapping = [
        _make_listing(n, n % 2 * 10, 10, "Index Fund", currency="EUR")
        for n in range(20_000, 40_000)
    ]
    renamed = [
        _make_listing(40_000, 0, 10, "Alder Fund", "A"),
        _make_listing(40_002, 100, 10, "Alder Index Fund", "A"),
    ]
    links_df = score_name_links(
        make_df(spark, SCHEMA, [*with_unique_isin, *overlapping, *renamed])
    )
    assert collect_sorted_rows(
        links_df, "from_listing_id", "to_listing_id", "gap_days"
    ) == [("L40000", "L40002", 90)]


def test_common_tokens_do_not_generate_candidate_pairs(spark):
    names_df = make_df(
        spark,
        "block int, words array<string>",
        [(0, [f"firm{n}", "holding", "inc"]) for n in range(2000)],
    )
    token_sets = WeightedSets(names_df, "words")
    assert (
        token_sets.candidates(
            token_sets.records, token_sets.records, ["block"], 0.5
        ).count()
        == 2000
    )


def test_high_confidence_and_manual_links_merge_entities_but_names_never_merge_different_isins(
    make_store,
):
    firms = {
        "OLD": ("Alder Mining Works", None, 1),
        "NEW": ("Alder Mining Works Inc", "AA1", 2),
        "WEAK": ("Alder Mining Works Inc", None, 4),
        "B1": ("Birch Inc", "BB1", 1),
        "B2": ("Birch Inc", None, 2),
        "B3": ("Birch Inc", "BB2", 3),
        "C": ("Cedar Inc", "CC1", 6),
        "D": ("Delta Inc", "DD1", 5),
    }
    ids = {ticker: f"US:{ticker}:equity" for ticker in firms}
    store = make_store(
        dim_asset=[
            asset(ids[t], name=name, isin=isin, country_domicile="US")
            for t, (name, isin, _) in firms.items()
        ],
        raw_price_daily=[
            make_bar(ids[t], day("2024-01-01") + timedelta(40 * n), 1.0)
            for t, (*_, n) in firms.items()
        ],
    )
    manual_links = [(ids["C"], ids["D"])] * 2 + [(ids["C"], "US:GONE:equity")]
    report = link_entities(store, manual_links)

    def extract_ticker(column):
        return f"split({column}, ':')[1]"

    canonical_tickers = {"NEW": "OLD", "C": "D"}
    assert_rows_equal(
        report.rows.selectExpr(
            extract_ticker("entity_id"),
            extract_ticker("linked_entity_id"),
            "is_contested",
        ),
        [
            (ticker, canonical_tickers.get(ticker, ticker), ticker.startswith("B"))
            for ticker in firms
        ],
    )
    ticker_exprs = extract_ticker("from_listing_id"), extract_ticker("to_listing_id")
    assert collect_sorted_rows(
        report.details["Low-confidence links"], *ticker_exprs
    ) == [("NEW", "WEAK")]
    manual_links_df = store.read(tables.NAME_LINKS).filter("match_method = 'manual'")
    assert collect_sorted_rows(
        manual_links_df, *ticker_exprs, "similarity", "gap_days", "confidence"
    ) == [("C", "D", None, None, 1.0)]
