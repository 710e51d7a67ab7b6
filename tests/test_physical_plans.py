"""Regression tests for physical plan properties that affect cluster performance."""

import re
from itertools import takewhile

import pytest

from panelwright import Store, tables
from panelwright.functions import joins
from panelwright.plans import layers
from panelwright.plans.datasets import Datasets
from panelwright.queries.catalogue import QUERIES
from tests.compare import assert_matches_definition, get_physical_plan


@pytest.fixture
def plan_of(spark, data_dir, configure):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


def _get_operators_above_scans(plan, table):
    """Yield the operator path from each scan of the table up to the plan root."""
    lines = [re.match(r"([ :+-]*)(.*)", line).groups() for line in plan.splitlines()]
    for scan_index in (
        n
        for n, (_, node) in enumerate(lines)
        if node.startswith("FileScan") and table.name in node
    ):
        path = [lines[scan_index]]
        for indent, node in reversed(lines[:scan_index]):
            if len(indent) < len(path[-1][0]):
                path.append((indent, node))
        yield [node for _, node in path]


def _get_operators_above_price_scan(plan):
    return next(_get_operators_above_scans(plan, tables.PRICES))


@pytest.mark.parametrize(
    "name", ["monthly_betas", "global_betas", "rolling_correlation"]
)
def test_rolling_statistics_use_one_shuffle_and_one_pass(plan_of, name):
    path = [node.split()[0] for node in _get_operators_above_price_scan(plan_of(name))]
    pre_agg_nodes = list(takewhile(lambda node: "Aggregate" not in node, path))
    assert [
        pre_agg_nodes.count(node) for node in ("Exchange", "Sort", "MapInArrow")
    ] == [1, 1, 1]
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    ["compound_monthly_returns", "liquidity_measures", "factor_loadings", "usd_prices"],
)
def test_bars_are_shuffled_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    shuffles = [
        node
        for node in _get_operators_above_price_scan(plan)
        if "Exchange" in node.split()[0]
    ]
    assert len(shuffles) == 1 and re.match(
        r"Exchange hashpartitioning\(asset_id#\d+, \d+\)", shuffles[0]
    )
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "monthly_returns",
        "exchange_ranking",
        "calendar_crosscheck",
        "integrity_checks",
        "coverage_gates",
    ],
)
def test_bars_are_partially_aggregated_before_first_shuffle(plan_of, name):
    path = _get_operators_above_price_scan(plan_of(name))
    first_shuffle_index = next(
        n for n, node in enumerate(path) if node.startswith("Exchange")
    )
    assert "partial_" in path[first_shuffle_index - 1]


def test_panel_reuses_price_scan_and_shuffle_for_monthly_returns_and_betas(
    spark, data_dir, plan_of
):
    panel_df = Datasets.at(spark, data_dir).panel
    panel_df.collect()
    final_plan = panel_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert len(re.findall("FileScan.*raw_price_daily", final_plan)) == 1
    assert re.search(r"ReusedExchange \[asset_id#\d+, date#\d+, bar#", final_plan)


def test_panel_from_bucketed_clean_prices_does_not_shuffle_bars(
    spark, data_dir, plan_of, configure
):
    store = Store.branch(spark, data_dir)
    layers.clean_prices(store)
    configure("spark.sql.shuffle.partitions", "11")
    layers.clean_prices(store, ["US"])
    panel_df = Datasets(store).panel
    paths = list(
        _get_operators_above_scans(get_physical_plan(panel_df), tables.CLEAN_PRICES)
    )
    assert len(paths) == 2 and tables.PRICES.name not in get_physical_plan(panel_df)
    for path in paths:
        pre_agg_nodes = list(takewhile(lambda node: "partial_" not in node, path))
        assert "Bucketed: true" in pre_agg_nodes[0] and not any(
            "Exchange" in node.split()[0] for node in pre_agg_nodes
        )
    assert_matches_definition(panel_df, "monthly_panel", data_dir)


def test_global_and_regional_betas_share_window_operators(plan_of):
    assert plan_of("global_betas").count("Window [") == plan_of("monthly_betas").count(
        "Window ["
    )


def test_entity_returns_shuffle_bars_once(plan_of):
    shuffles = [
        node
        for node in _get_operators_above_price_scan(plan_of("entity_returns"))
        if node.startswith("Exchange")
    ]
    assert len(shuffles) == 1 and "entity_id" not in shuffles[0]


def test_entity_panel_shuffles_bars_once(spark, data_dir, plan_of):
    paths = _get_operators_above_scans(
        get_physical_plan(Datasets.at(spark, data_dir).entity_panel), tables.PRICES
    )
    pre_agg_paths = (
        takewhile(lambda node: "partial_" not in node, path) for path in paths
    )
    assert sorted(
        sum(node.startswith("Exchange") for node in nodes) for nodes in pre_agg_paths
    ) == [0, 1]


def test_asset_class_filter_is_applied_before_shuffle(plan_of):
    path = _get_operators_above_price_scan(plan_of("value_weighted_returns"))
    first_shuffle_index = next(
        n for n, node in enumerate(path) if node.startswith("Exchange")
    )
    assert any("LeftSemi" in node for node in path[:first_shuffle_index])


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert (
        "EqualTo(asset_id,US:ZQXA:equity), GreaterThanOrEqual(date,2020-01-01)"
        in plan_of("price_history")
    )
    assert "ReadSchema: struct<asset_id:string,date:date>" in plan_of("exit_years")
    assert "EqualTo(data_type,fundamentals)" in plan_of("load_earnings")


def test_payload_is_parsed_once(plan_of):
    # The second from_json is a lazy coalesce fallback, evaluated only for bodies the first cannot parse.
    plan = plan_of("payload_load_log")
    assert re.findall(r"from_json\((?:ArrayType\()+(\w+)", plan) == [
        "MapType",
        "StringType",
    ]
    assert "transform(coalesce(" in plan.partition("from_json(ArrayType")[0]
    assert plan_of("parse_factor_archives").count("ArrowEvalPython") == 1


def test_large_lookups_fall_back_to_shuffle_join_with_same_result(
    spark, data_dir, plan_of, monkeypatch
):
    assert "BroadcastExchange" in plan_of("compound_monthly_returns")
    monkeypatch.setattr(joins, "BROADCAST_SOURCE_BYTES", 0)
    assert "BroadcastExchange" not in plan_of("compound_monthly_returns")
    assert_matches_definition(
        QUERIES["compound_monthly_returns"](spark, data_dir),
        "compound_monthly_returns",
        data_dir,
    )
