"""Tests that results are invariant to future data, price scale, and input row order and partitioning."""

import pytest

from panelwright import Datasets, Store, tables
from panelwright.operators import provenance
from tests.compare import assert_rows_equal, collect_sorted_rows

CUTOFF_DATE = "DATE '2024-07-01'"


def _make_modified_datasets(spark, data_dir, transforms):
    store = Store.branch(spark, data_dir)
    for table, transform in transforms.items():
        store.replace(table, transform(store.read(table)))
    return Datasets(store)


@pytest.fixture(scope="module")
def original(spark, data_dir):
    return Datasets.at(spark, data_dir)


def test_monthly_results_have_no_lookahead_bias(spark, data_dir, original):
    def filter_before_cutoff(df):
        return df.filter(f"date < {CUTOFF_DATE}")

    dated_tables = (
        tables.PRICES,
        tables.SPLITS,
        tables.DIVIDENDS,
        tables.FX,
        tables.FACTORS,
    )
    statement_filter = {
        tables.STATEMENTS: lambda df: df.filter(
            f"greatest(report_date, filing_date) < {CUTOFF_DATE}"
        )
    }
    snapshot = _make_modified_datasets(
        spark,
        data_dir,
        dict.fromkeys(dated_tables, filter_before_cutoff) | statement_filter,
    )
    for name in ("monthly_betas", "sized_months"):
        snapshot_rows = collect_sorted_rows(getattr(snapshot, name))
        assert snapshot_rows
        assert_rows_equal(
            getattr(original, name).filter(f"month < {CUTOFF_DATE}"), snapshot_rows
        )


def test_rescaled_prices_have_the_same_returns(spark, data_dir, original):
    def rescale(df):
        return df.withColumn("adjusted_close", df.adjusted_close / 7)

    rescaled = _make_modified_datasets(spark, data_dir, {tables.PRICES: rescale})
    assert_rows_equal(rescaled.monthly_returns, original.monthly_returns)


def test_clean_prices_are_independent_of_row_order_and_partitioning(
    spark, data_dir, original, configure
):
    expected = collect_sorted_rows(
        provenance.compute_fingerprints(original.clean_prices)
    )
    configure("spark.sql.shuffle.partitions", "3")
    repartitioned = _make_modified_datasets(
        spark, data_dir, {tables.PRICES: lambda df: df.repartition(11)}
    )
    assert (
        collect_sorted_rows(provenance.compute_fingerprints(repartitioned.clean_prices))
        == expected
    )
