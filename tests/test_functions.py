"""Unit tests for the shared functions, checked against brute-force reference results."""

import random
import statistics
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from panelwright.functions import joins, keyed
from panelwright.functions.asof import AsOfLookup, asof_join, expand_intervals_to_months
from panelwright.functions.frames import aggregate, filter_isin
from panelwright.functions.graph import connected_components
from panelwright.functions.numeric import correlation
from panelwright.functions.parsing import parse_date, parse_number, parse_integer
from panelwright.functions.ranking import (
    percentile_of_ranked,
    with_group_rank,
    get_top_n,
)
from panelwright.functions.rolling import with_trailing_moments
from panelwright.functions.text import literal
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import day, make_df


def _evaluate_on_texts(spark, expression, texts):
    return dict(
        collect_sorted_rows(
            make_df(spark, "text string", [(text,) for text in texts]),
            "text",
            expression,
        )
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "",
        "None",
        "2024",
        "2024-1-5",
        "0000-00-00",
        "2025-02-29",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T00:00",
    ]
    expected = {"2024-02-29": day("2024-02-29"), **dict.fromkeys(invalid)}
    assert _evaluate_on_texts(spark, parse_date("text"), expected) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        "",
        ".",
        "None",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "true",
    ]
    expected = {
        "-1.5": -1.5,
        "+2": 2.0,
        ".5": 0.5,
        "3.": 3.0,
        "1E-3": 0.001,
        **dict.fromkeys(invalid),
    }
    assert _evaluate_on_texts(spark, parse_number("text"), expected) == expected


def test_parse_integer_truncates_exactly_and_returns_null_on_overflow(spark):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "1.5e3": 1500,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1e30": None,
    }
    assert _evaluate_on_texts(spark, parse_integer("text"), expected) == expected
    assert _evaluate_on_texts(spark, parse_integer("text", "int"), [str(2**31)]) == {
        str(2**31): None
    }


def test_literal_escapes_quotes_and_backslashes(spark):
    text = r"O'Neil \' \n ${x}"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_filter_isin_rejects_bare_string(spark):
    with pytest.raises(TypeError):
        filter_isin(spark.range(1), "exchange_code", "US")


def test_correlation_is_null_for_constant_or_short_series(spark):
    series = {
        "line": [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (9.0, None)],
        "constant": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.0, None)],
        "short": [(1.0, 1.0), (2.0, 2.0)],
    }
    df = make_df(
        spark,
        "name string, x double, y double",
        [(name, *pair) for name, pairs in series.items() for pair in pairs],
    )
    assert_rows_equal(
        aggregate(df, ["name"], correlation("x", "y")),
        [("line", 1.0), ("constant", None), ("short", None)],
    )


def _compute_trailing_moments(df, length):
    moments = {"xx": ("x", "x"), "yy": ("y", "y"), "xy": ("x", "y")}
    return with_trailing_moments(df, "k", "p", length, {"n": "x"}, moments).selectExpr(
        "*", "IF(n > 0, xx, NULL) AS ss_x", "IF(n > 0, xy, NULL) AS sp_x_y"
    )


def test_rolling_moments_are_numerically_stable_for_spiked_and_near_constant_series(
    spark,
):
    def make_fixed_rate_returns(rate, decimals):
        return [
            b / a - 1
            for a, b in pairwise(
                round(100 * (1 + rate) ** n, decimals) for n in range(901)
            )
        ]

    rng = random.Random(3)
    market, spiked = ([rng.gauss(0, 0.01) for _ in range(900)] for _ in range(2))
    spiked[10], spiked[600] = 1e14, 1e6
    series = [
        spiked,
        make_fixed_rate_returns(0.0002, 6),
        make_fixed_rate_returns(0.001, 9),
    ]
    rows = [
        (k, p, x, market[p])
        for k, values in enumerate(series)
        for p, x in enumerate(values)
    ]
    result = _compute_trailing_moments(
        make_df(spark, "k int, p int, x double, y double", rows), 252
    )
    sampled = result.filter("p % 40 = 0 AND n > 2")
    for k, p, stddev, rho in collect_sorted_rows(
        sampled, "k", "p", "sqrt(xx / (n - 1))", "xy / sqrt(xx * yy)"
    ):
        x, y = (values[max(p - 251, 0) : p + 1] for values in (series[k], market))
        assert stddev == pytest.approx(statistics.stdev(x), rel=1e-12, abs=0)
        assert rho == pytest.approx(statistics.correlation(x, y), rel=0, abs=1e-9)


def test_multi_window_rolling_moments_are_independent_of_arrow_batch_size(
    spark, configure
):
    rng = random.Random(5)
    positions = ((k, p) for k in range(9) for p in range(k * 9 + 40))
    values = [
        (k, p, rng.choice([None, 0.1, rng.gauss(0, 1)]) if k else 0.1)
        for k, p in positions
    ]
    df = make_df(spark, "k int, p int, x double", values)

    def collect_moments(batch_size):
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_size))
        lengths = {"n": 1, "short": 4, "long": 30}
        moments = dict.fromkeys(("short", "long"), ("x", "x"))
        return collect_sorted_rows(
            with_trailing_moments(df, "k", "p", lengths, {"n": "x"}, moments)
        )

    result = collect_moments(7)
    assert result == collect_moments(10_000)
    series = {k: [x for key, _, x in values if key == k] for k in range(9)}
    for k, p, x, n, *actual in result:
        windows = (
            [x for x in series[k][max(p + 1 - size, 0) : p + 1] if x is not None]
            for size in (4, 30)
        )
        expected = [
            len(window) * statistics.pvariance(window or [0]) for window in windows
        ]
        assert n == (x is not None) and actual == pytest.approx(
            expected, rel=1e-12, abs=0
        )


@pytest.mark.parametrize("length", [2, 7, 50])
def test_rolling_moments_match_brute_force(spark, length):
    rng = random.Random(length)
    pairs = [
        (rng.gauss(0, 0.01), rng.gauss(0, 0.01)) if rng.random() < 0.8 else (None, None)
        for _ in range(130)
    ]
    pairs[20] = (1e9, 0.5)
    df = make_df(
        spark,
        "k int, p int, x double, y double",
        [(k, p, *xy) for k in (1, 2) for p, xy in enumerate(pairs)],
    )
    result = _compute_trailing_moments(df, length)

    expected = []
    for p in range(len(pairs)):
        window = np.array(
            [xy for xy in pairs[max(0, p - length + 1) : p + 1] if xy[0] is not None]
        ).reshape(-1, 2)
        x, y = (window - window.mean(axis=0)).T if len(window) else (None, None)
        sums = (None, None) if x is None else (float(x @ x), float(x @ y))
        expected += [(f"{k}/{p}", len(window), *sums) for k in (1, 2)]
    assert_rows_equal(
        result.selectExpr("concat(k, '/', p)", "n", "ss_x", "sp_x_y"), expected
    )


def test_rolling_variance_of_constant_is_exactly_zero_after_extreme_outliers(spark):
    rng = random.Random(8)
    constants = (
        -0.0003,
        0.0,
        1e-6,
        2.6e-6,
        1 / 3,
        12345.678,
        *(rng.gauss(0, 10 ** -rng.randrange(7)) for _ in range(20)),
    )
    history = [
        rng.choice([1e7, 1e12, 3.0, *[rng.gauss(0, 0.02)] * 500]) for _ in range(3000)
    ]
    series = [
        (k, p, x, x)
        for k, constant in enumerate(constants)
        for p, x in enumerate(history + [constant] * 7000)
    ]
    result = _compute_trailing_moments(
        make_df(spark, "k int, p int, x double, y double", series), 252
    )
    assert collect_sorted_rows(
        result.filter("p >= 3251").select("ss_x").distinct()
    ) == [(0.0,)]


def test_ranks_are_exact_when_skewed_group_with_ties_spans_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 20 + ["a", "b", f"only {n}"]),
            rng.choice([0.0, rng.random()]),
            n,
        )
        for n in range(900)
    ]
    result = with_group_rank(
        make_df(spark, "g string, x double, id int", rows), ["g"], ["x", "id"]
    )

    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[0]].append(row)
    assert_rows_equal(
        result,
        [
            (*row, rank, len(group))
            for group in groups.values()
            for rank, row in enumerate(group, 1)
        ],
    )
    assert_rows_equal(
        aggregate(result, ["g"], percentile_of_ranked("x", 0.9)),
        [
            (g, float(np.quantile([x for _, x, _ in group], 0.9)))
            for g, group in groups.items()
        ],
    )


def test_top_n_breaks_ties_by_ascending_key(spark):
    df = make_df(
        spark, "name string, n bigint", [("c", 5), ("b", 5), ("z", 9), ("a", 1)]
    )
    assert_rows_equal(get_top_n(df, 2, "n", "name"), [(1, "z", 9), (2, "b", 5)])


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(9)
    chain = rng.sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(200, 400)),
        (900, 900),
        (801, 800),
        (800, 801),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (chain, [700, *range(200, 400)], [800, 801])
        for node in nodes
        if node > min(nodes)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges), "a", "b"), expected
    )


def test_salted_aggregate_adds_group_total_to_every_row(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 2000, -1, id % 10) AS g")
    totals = joins.with_salted_aggregate(
        df, ["g"], "size", "count(*)", "sum", spread_by="id"
    )
    assert_rows_equal(
        aggregate(totals, ["g", "size"], "count(*)"),
        [(-1, 2000, 2000), *((g, 100, 100) for g in range(10))],
    )


def test_asof_join_uses_latest_history_row_including_nulls(spark):
    df = make_df(
        spark,
        "k string, d date",
        [
            (k, day(f"2024-01-0{n}"))
            for k, n in (("a", 1), ("a", 2), ("a", 5), ("b", 5))
        ],
    )
    history = make_df(
        spark,
        "k string, d date, v int",
        [("a", day("2024-01-02"), 7), ("a", day("2024-01-04"), None)],
    )
    joined = asof_join(df, history, key="k", on="d")
    assert_rows_equal(
        joined.selectExpr("k", "day(d)", "v"),
        [("a", 1, None), ("a", 2, 7), ("a", 5, None), ("b", 5, None)],
    )


def test_asof_lookup_fills_forward_only(spark):
    series = make_df(
        spark,
        "k string, d date, v int",
        [("a", day("2024-01-10"), 1), ("a", day("2024-03-01"), 2)],
    )
    expected = {
        "2024-01-09": None,
        "2024-01-10": 1,
        "2024-02-29": 1,
        "2024-03-01": 2,
        "2090-01-01": 2,
    }
    df = make_df(
        spark,
        "key string, at date",
        [(key, day(as_of)) for as_of in expected for key in ("a", "b", None)],
    )
    result = AsOfLookup(series, "k", "d", "v").attach(df, "key", "at", "v")
    assert_rows_equal(
        result,
        [
            (key, day(as_of), v if key == "a" else None)
            for as_of, v in expected.items()
            for key in ("a", "b", None)
        ],
    )


def test_far_future_date_does_not_inflate_asof_lookup(spark):
    dates = ("2024-01-05", "2024-01-08", "9999-12-31")
    series = make_df(
        spark,
        "k string, d date, v int",
        [("a", day(date), n) for n, date in enumerate(dates)],
    )
    lookup = AsOfLookup(series, "k", "d", "v")
    assert (lookup.filled.count(), lookup.lasting.count()) == (3, 2)
    df = make_df(
        spark,
        "key string, at date",
        [("a", day(as_of)) for as_of in ("2024-01-07", "5000-01-01", dates[2])],
    )
    assert collect_sorted_rows(
        lookup.attach(df, "key", "at", "v"), "year(at)", "v"
    ) == [(2024, 0), (5000, 1), (9999, 2)]


def test_intervals_expand_only_to_existing_months_that_start_in_range(spark):
    months = make_df(
        spark,
        "k string, month date",
        [("a", day(f"2024-0{n}-01")) for n in (1, 2, 3, 6, 7)],
    )
    intervals = make_df(
        spark,
        "k string, valid_from date, valid_to date, tag string",
        [
            ("a", day("2024-01-02"), day("2024-06-01"), "closed"),
            ("a", day("2024-06-01"), None, "open"),
            ("a", day("2024-03-01"), day("2024-01-01"), "backwards"),
        ],
    )
    expanded = expand_intervals_to_months(intervals, months, "k", ["tag"]).selectExpr(
        "tag", "month(month)"
    )
    assert_rows_equal(
        expanded,
        [("closed", 2), ("closed", 3), ("closed", 6), ("open", 6), ("open", 7)],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_filter_new_records_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keyed, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    existing, incoming = (
        make_df(spark, "k int, date date", [(1, day(f"2024-01-0{n}")) for n in days])
        for days in ((1, 2, 4), (2, 3, 4))
    )
    assert_rows_equal(
        keyed.filter_new_records(incoming, existing, ["k", "date"]),
        [(1, day("2024-01-03"))],
    )


def test_keyed_batch_filters_exactly_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    matched = keyed.KeyedBatch(spark.range(0, 3000, 7), ["id"]).narrow(
        spark.range(2000)
    )
    assert_rows_equal(matched, [(n,) for n in range(0, 2000, 7)])
