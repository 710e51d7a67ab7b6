"""Scalability tests: shuffle, write, broadcast and per-task data volumes stay proportionate as tables grow."""

import re
from itertools import product

import pytest

from panelwright import Store, tables
from panelwright.functions import joins, keyed, tasks
from panelwright.functions.keyed import KeyedBatch
from panelwright.operators import hash_tree, name_links, provenance
from panelwright.plans import builds, layers
from panelwright.plans.datasets import Datasets
from panelwright.queries.catalogue import QUERIES
from tests.compare import (
    assert_matches_definition,
    assert_rows_equal,
    get_physical_plan,
)
from tests.samples import make_arrow_table

A = "US:A:equity"
MONTHS = [
    f"{year}-{month:02d}" for year, month in product(range(2018, 2024), range(1, 13))
]


def _make_table_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def _generate_bars(spark):
    values = (f"1D AS {name}" for name in tables.PRICE_FIELDS)
    keys = (
        "concat('US:', id % 100) AS asset_id",
        "date_from_unix_date(id DIV 100) AS date",
    )
    return spark.range(20_000).selectExpr(*keys, *values, "id AS volume")


def _count_shuffled_rows(df):
    def count_in_subtree(node):
        if "QueryStage" in node.nodeName():
            return count_in_subtree(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def large_batches(monkeypatch, configure):
    """Treat every batch as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def large_prices(spark, data_dir, monkeypatch):
    """Lower the task size so the sample bars need 20 tasks, doubling the session's 8 partitions twice to 32."""
    source_bytes = joins.estimate_source_bytes(
        Store.open(spark, data_dir).read(tables.PRICES)
    )
    monkeypatch.setattr(tasks, "TASK_SOURCE_BYTES", source_bytes // 20)


def _get_fixed_shuffle_partition_counts(df):
    """Return the partition counts of the shuffles on asset_id that AQE cannot coalesce."""
    return re.findall(
        r"Exchange hashpartitioning\(asset_id#\d+, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(df),
    )


def test_large_batch_lookup_avoids_full_table_shuffle(
    spark, large_batches, monkeypatch
):
    table = _generate_bars(spark)
    expected = table.filter("volume % 97 = 0")
    batch = KeyedBatch(expected, tables.BAR_KEY)
    assert _count_shuffled_rows(batch.narrow(table)) < 2_000
    assert_rows_equal(batch.narrow(table), expected)
    monkeypatch.setattr(keyed, "MAX_FILTER_WORDS", 1)
    assert_rows_equal(batch.narrow(table), expected)


def test_entity_linking_does_not_broadcast_listings_or_names(
    spark, data_dir, monkeypatch
):
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_plan_and_checkpoint(df):
        # The connected components search holds only the links, and may broadcast them when there are few.
        if df.columns != ["node", "root"]:
            plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_plan_and_checkpoint)
    datasets = Datasets.at(spark, data_dir)
    linked = name_links.merge_linked_entities(
        datasets.listings,
        datasets.entities,
        name_links.score_name_links(datasets.listings),
    )
    assert plans and not any(
        "BroadcastExchange" in plan for plan in [*plans, get_physical_plan(linked)]
    )


def test_total_return_partition_count_scales_with_input_size(
    spark, data_dir, large_prices
):
    daily = Datasets.at(spark, data_dir).bars_with_total_returns
    assert (
        _get_fixed_shuffle_partition_counts(daily) == ["32"]
        and get_physical_plan(daily).count("Exchange") == 1
    )
    assert_matches_definition(
        QUERIES["total_return_index"](spark, data_dir), "total_return_index", data_dir
    )


def test_daily_layer_bucket_count_scales_with_input_size(spark, data_dir, large_prices):
    store = Store.branch(spark, data_dir)
    assert_matches_definition(
        builds.build_point_in_time_panel(store).rows, "point_in_time_panel", data_dir
    )
    assert _get_fixed_shuffle_partition_counts(Datasets(store).clean_prices) == ["32"]
    layers.clean_prices(store)
    for table in (tables.DAILY_LAYER, tables.CLEAN_PRICES):
        assert [folder.buckets for folder in store.version(table).folders] == [32]


@pytest.mark.parametrize("name", ["global_betas", "monthly_betas", "monthly_panel"])
def test_rolling_beta_partition_count_scales_with_input_size(
    spark, data_dir, large_prices, name
):
    df = (
        Datasets.at(spark, data_dir).panel
        if name == "monthly_panel"
        else QUERIES[name](spark, data_dir)
    )
    assert set(_get_fixed_shuffle_partition_counts(df)) == {
        "32"
    } and "REPARTITION_BY_COL" not in get_physical_plan(df)
    assert_matches_definition(df, name, data_dir)


def test_large_revision_batch_avoids_shuffling_unrevised_bars(spark, large_batches):
    prices = _generate_bars(spark)
    is_revised = "volume % 97 = 0"
    staged = prices.filter(is_revised).selectExpr(
        "* EXCEPT (close)", "2D AS close", "volume AS arrival"
    )
    revised = provenance.apply_price_revisions(prices, staged)
    assert _count_shuffled_rows(revised) < 2_000
    assert_rows_equal(
        revised.select("volume", "close"),
        prices.selectExpr("volume", f"IF({is_revised}, 2D, 1D) AS close"),
    )


def test_build_diff_shuffles_only_bars_in_changed_months(
    spark, make_store, large_batches
):
    prices = _generate_bars(spark)
    changed = prices.selectExpr(
        "* EXCEPT (close)", "IF(volume IN (0, 19999), 2D, 1D) AS close"
    )
    old, new = (
        make_store().replace(tables.CLEAN_PRICES, df).rows for df in (prices, changed)
    )
    changed_months = hash_tree.diff_months(
        *(hash_tree.build_hash_tree(df.fillna("US")) for df in (old, new))
    )
    differences = hash_tree.diff_bars(old, new, changed_months)
    assert _count_shuffled_rows(differences) < 200
    assert_rows_equal(
        differences.select("asset_id", "changed_columns"),
        [("US:0", "close"), ("US:99", "close")],
    )
