"""Tests for results with no exact SQL equivalent: approximate aggregates, model fits and fingerprints."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from panelwright import Datasets, tables
from panelwright.functions.frames import union_all
from panelwright.operators import coverage, delisting_model, loadings, provenance
from panelwright.plans import research
from panelwright.queries import coverage as coverage_queries
from panelwright.queries import panel as panel_queries
from panelwright.queries import validation
from panelwright.queries.definitions import build_sql
from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.samples import (
    make_arrow_table,
    asset,
    make_bar,
    bars,
    day,
    make_factor,
    generate_weekdays,
)


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    returns_by_exchange = defaultdict(list)
    returns_sql = f"SELECT exchange_code, daily_return FROM ({build_sql('clean_prices')}) WHERE daily_return IS NOT NULL"
    for code, value in run_sql(f"{returns_sql} ORDER BY daily_return", data_dir)[1]:
        returns_by_exchange[code].append(value)
        returns_by_exchange["(all)"].append(value)
    estimates = collect_sorted_rows(
        coverage_queries.approx_return_quantiles(spark, data_dir)
    )
    assert len(estimates) == 7 * len(returns_by_exchange)
    for code, pct, n, estimate in estimates:
        min_rank = bisect_left(returns_by_exchange[code], estimate) + 1
        max_rank = bisect_right(returns_by_exchange[code], estimate)
        assert n == len(returns_by_exchange[code]) and min_rank <= max_rank
        assert min_rank - (0.001 * n + 1) <= pct * n / 100 <= max_rank + (0.001 * n + 1)


def test_approx_instrument_counts_are_within_tolerance_for_every_group(spark, data_dir):
    exact_counts_sql = """
        SELECT coalesce(code, '(all)'), coalesce(period, '(all)'), count(*), count(DISTINCT asset_id)
        FROM (SELECT *, coalesce(exchange_code, '(none)') AS code, year(date)::VARCHAR AS period FROM raw_price_daily)
        GROUP BY CUBE (code, period)"""
    estimates = collect_sorted_rows(
        coverage_queries.approx_instrument_counts(spark, data_dir)
    )
    for (*group, estimate), (*expected_group, exact_count) in zip(
        estimates, sorted(run_sql(exact_counts_sql, data_dir)[1]), strict=True
    ):
        assert group == expected_group
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_instrument_counts_are_within_tolerance_at_high_cardinality(spark):
    prices_df = spark.range(200_000).selectExpr(
        "string(id div 2) AS asset_id",
        "string(NULL) AS exchange_code",
        "make_date(int(2020 + id % 2), 1, 2) AS date",
    )
    counts = collect_sorted_rows(
        coverage.estimate_instrument_counts(prices_df), "exchange_code", "n_assets"
    )
    assert {code for code, _ in counts} == {"(none)", "(all)"}
    assert all(estimate == pytest.approx(100_000, rel=0.05) for _, estimate in counts)


def test_qq_points_are_exact_order_statistics_and_normal_quantiles(spark, data_dir):
    valid_returns_sql = f"SELECT return_local FROM ({build_sql('panel_returns')}) WHERE return_local BETWEEN -1 AND 2"
    values = np.sort([value for (value,) in run_sql(valid_returns_sql, data_dir)[1]])
    points = collect_sorted_rows(coverage_queries.return_qq(spark, data_dir))
    assert [row[:2] for row in points] == [
        (point, point * (len(values) - 1) // 1999) for point in range(2000)
    ]
    for _, rank, observed, theoretical in points:
        probability = (
            math.erfc((values.mean() - theoretical) / (values.std() * math.sqrt(2))) / 2
        )
        assert observed == values[rank]
        assert probability == pytest.approx((rank + 0.5) / len(values), rel=1e-9)


def test_factor_loadings_match_least_squares_fit(spark, data_dir):
    observations_sql = f"""
        WITH daily AS (SELECT * FROM ({build_sql("preferred_factors")}) WHERE frequency = 'daily'),
        served AS (
            SELECT asset_id,
                   if(region IN (SELECT region FROM daily WHERE factor_name = 'mkt_rf'), region, 'Global') AS region
            FROM ({build_sql("asset_regions")})),
        wide AS (
            SELECT region, date, list(value ORDER BY factor_name) AS factors FROM daily
            WHERE factor_name IN ('hml', 'mkt_rf', 'rf', 'smb') GROUP BY ALL HAVING count(*) = 4)
        SELECT asset_id, region, daily_return, factors
        FROM ({build_sql("clean_prices")}) JOIN served USING (asset_id) JOIN wide USING (region, date)
        WHERE return_flag = 'clean' AND daily_return IS NOT NULL"""
    samples = defaultdict(list)
    for asset_id, region, daily_return, (hml, market, risk_free, smb) in run_sql(
        observations_sql, data_dir
    )[1]:
        samples[asset_id, region].append(
            (daily_return - risk_free, 1, market, smb, hml)
        )
    expected = []
    for key, sample in samples.items():
        if len(sample) >= 120:
            y = np.array(sample)[:, 0]
            x = np.array(sample)[:, 1:]
            coefs = np.linalg.lstsq(x, y)[0]
            expected.append(
                (
                    *key,
                    len(sample),
                    *coefs,
                    1 - np.var(y - x @ coefs) / np.var(y) if np.ptp(y) else None,
                )
            )
    assert expected
    assert_rows_equal(panel_queries.factor_loadings(spark, data_dir), expected)


@pytest.mark.parametrize(
    "value_factor", [lambda market, size: market - 2 * size, lambda market, size: 0.003]
)
def test_loadings_are_null_for_collinear_or_constant_factors(make_store, value_factor):
    rng = np.random.default_rng(4)
    factors = [
        make_factor(name, factor_date, float(value))
        for factor_date, (market, size) in zip(
            generate_weekdays("2024-01-01", 130), rng.normal(0, 0.01, (130, 2))
        )
        for name, value in {
            "mkt_rf": market,
            "smb": size,
            "hml": value_factor(market, size),
            "rf": 0,
        }.items()
    ]
    prices = bars("US:A:equity", "2024-01-01", rng.uniform(9, 10, 130).tolist())
    datasets = Datasets(
        make_store(
            dim_asset=[asset("US:A:equity")],
            raw_price_daily=prices,
            factor_return=factors,
        )
    )
    loadings_df = loadings.factor_loadings(
        datasets.daily_returns,
        datasets.regions,
        datasets[tables.FACTORS],
        datasets[tables.EXCHANGES],
    )
    assert collect_sorted_rows(loadings_df) == [
        ("US:A:equity", "Global", 129, None, None, None, None, None)
    ]


def _roc_auc(scores, labels):
    positive_scores, negative_scores = (
        np.array([s for s, label in zip(scores, labels) if label is target_label])
        for target_label in (True, False)
    )
    return float(np.mean(np.sign(positive_scores[:, None] - negative_scores) / 2 + 0.5))


def test_delisting_model_auc_is_comparable_to_price_drop_baseline_on_holdout(
    make_store,
):
    rng = np.random.default_rng(6)
    assets, prices, price_drops = [], [], {}
    for n in range(240):
        asset_id, is_distressed = f"US:T{n}:equity", n % 3 == 0
        reason = "unknown" if n >= 220 else "performance" if is_distressed else "merger"
        closes = (
            20
            * np.cumprod(
                1
                + rng.normal(
                    -0.004 * is_distressed, 0.025, rng.choice([1, 30, 150, 150])
                )
            )
        ).tolist()
        assets.append(
            asset(
                asset_id,
                delist_reason=reason,
                delist_date=day("2024-06-01" if n % 2 else "2025-06-01"),
            )
        )
        prices += bars(asset_id, "2023-01-02", closes, volume=None)
        price_drops[asset_id] = closes[max(0, len(closes) - 61)] / closes[-1]
    store = make_store(dim_asset=assets, raw_price_daily=prices)

    report = research.classify_delistings(store)
    predictions = collect_sorted_rows(report.rows)
    holdout_ids, _, labels, probabilities = zip(
        *(row for row in predictions if row[1] == "test")
    )
    assert len(predictions) == 240 and all(0 < row[3] < 1 for row in predictions)
    assert report.counts["roc_area"] == pytest.approx(_roc_auc(probabilities, labels))
    assert (
        report.counts["roc_area"]
        >= _roc_auc([price_drops[asset_id] for asset_id in holdout_ids], labels) - 0.05
    )

    relabel_holdout_expr = "IF(delist_date < DATE '2025-01-01', delist_reason, 'performance') AS delist_reason"
    relabelled_assets_df = store.read(tables.ASSETS).selectExpr(
        "* EXCEPT (delist_reason)", relabel_holdout_expr
    )
    rescored_df = delisting_model.classify_delistings(
        Datasets(store).bars.repartition(5), relabelled_assets_df
    )
    assert_rows_equal(
        rescored_df.select("asset_id", "p_performance"),
        [(row[0], row[3]) for row in predictions],
    )


def test_delisting_model_predicts_one_half_for_single_class_training_data(make_store):
    merged_asset = asset(
        "US:A:equity", delist_reason="merger", delist_date=day("2024-06-01")
    )
    store = make_store(
        dim_asset=[merged_asset],
        raw_price_daily=[make_bar("US:A:equity", "2024-01-02", 1.0)],
    )
    assert collect_sorted_rows(research.classify_delistings(store).rows) == [
        ("US:A:equity", "train", False, 0.5)
    ]


def test_fingerprints_ignore_row_order_and_detect_changes(spark):
    first_bar = make_bar("a", "2024-01-02", 1.0, open=3.0, exchange_code="US")
    second_bar = make_bar("a", "2024-01-03", 2.0, exchange_code="US")
    variants = [
        [first_bar, second_bar],
        [second_bar, first_bar, {**first_bar, "exchange_code": "LN"}],
        [first_bar],
        [first_bar, second_bar, second_bar, second_bar],
        [{**first_bar, "open": None}, second_bar],
        [{**first_bar, "open": None, "high": 3.0}, second_bar],
        [{**first_bar, "close": 2.0}, {**second_bar, "close": 1.0}],
    ]
    variant_dfs = (
        spark.createDataFrame(make_arrow_table(tables.CLEAN_PRICES, rows))
        for rows in variants
    )
    fingerprints_df = union_all(
        provenance.compute_fingerprints(df).selectExpr(f"{n} AS n", "*")
        for n, df in enumerate(variant_dfs)
    )
    by_variant = sorted(
        collect_sorted_rows(
            fingerprints_df.filter("exchange_code = 'US'"), "n", "fingerprint"
        )
    )
    original, reordered, *changed = (fingerprint for _, fingerprint in by_variant)
    assert original == reordered
    assert len({original, *changed}) == 1 + len(changed)


def test_fingerprint_counts_and_date_ranges_are_exact(spark, data_dir):
    expected_sql = f"""SELECT exchange_code, count(*), count(DISTINCT asset_id), min(date), max(date)
                FROM ({build_sql("clean_prices")}) GROUP BY ALL"""
    assert_rows_equal(
        validation.cleaned_fingerprints(spark, data_dir).drop("fingerprint"),
        run_sql(expected_sql, data_dir)[1],
    )
