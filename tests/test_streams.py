"""Streaming tests for late, duplicate and interrupted batches."""

import random
import re
from itertools import count, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelwright import Store, tables
from panelwright.functions.keyed import KeyedBatch
from panelwright.plans.layers import clean_prices
from panelwright.streaming import bars as bar_streams
from panelwright.streaming import neighbours
from panelwright.streaming.months import stream_monthly_returns
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import make_arrow_table, asset, make_bar, day

A, LONDON = "US:A:equity", "LN:C:equity"


def _create_table_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def _count_rows_written(store, table, action):
    existing_folders = store.folders_in_use(table)
    action()
    return sum(
        folder.rows
        for folder in store.version(table).folders
        if folder.path not in existing_folders
    )


def test_small_batch_rewrites_small_fraction_of_cleaned_layer(spark, data_dir):
    store = Store.branch(spark, data_dir)
    total_rows = clean_prices(store).counts["rows"]
    batch = store.read(tables.STAGED_PRICES).filter("pmod(xxhash64(arrival), 100) = 0")
    rows_written = _count_rows_written(
        store,
        tables.CLEAN_PRICES,
        lambda: bar_streams.repair_cleaned_bars(store, batch),
    )
    assert 0 < rows_written < total_rows / 100


def test_incremental_cleaning_prunes_partitions_beyond_adjacent_bars(spark, make_store):
    history = [
        make_bar(A, dt, 1.0) for dt in ("2023-05-02", "2024-01-31", "2024-02-29")
    ]
    store = make_store(dim_asset=[asset(A)], raw_price_daily=history)
    clean_prices(store)
    store.compact(tables.PRICES)
    store.append(
        tables.CLEANING_BAR_VERSIONS,
        _create_table_df(spark, tables.STAGED_PRICES, [history[0] | {"arrival": 1}]),
    )
    # Corrupt the files in older month partitions so the batch fails if it reads any of them.
    old_files = [
        file
        for table in (tables.PRICES, tables.CLEANING_BAR_VERSIONS)
        for folder in store.folders_in_use(table)
        for file in Path(folder.removeprefix("file:")).glob("month=*/*.parquet")
        if file.parent.name < "month=2024-02"
    ]
    assert len(old_files) == 3
    for file in old_files:
        file.write_text("unreadable")

    bar_streams.repair_cleaned_bars(
        store,
        _create_table_df(
            spark, tables.STAGED_PRICES, [make_bar(A, "2024-03-01", 1.5, arrival=2)]
        ),
    )
    assert collect_sorted_rows(
        store.read(tables.CLEAN_PRICES).filter("date = '2024-03-01'"), "daily_return"
    ) == [(0.5,)]


def test_incremental_cleaning_of_sparse_histories_matches_full_recompute(
    spark, make_store, monkeypatch
):
    rng = random.Random(5)
    asset_ids = [f"US:S{n}:equity" for n in range(200)]
    days = [
        day(f"2024-{month:02d}-{n}")
        for month in range(1, 10)
        for n in ("01", "15", "28")
    ]

    def generate_bars(densities):
        density_by_asset = {asset_id: rng.choice(densities) for asset_id in asset_ids}
        keys = [
            (asset_id, dt)
            for asset_id, dt in product(asset_ids, days)
            if rng.random() < density_by_asset[asset_id]
        ]
        return [
            make_bar(asset_id, dt, rng.choice([None, 0.0, *[rng.uniform(1, 2)] * 3]))
            for asset_id, dt in keys
        ]

    raw = generate_bars([0, 0.1, 0.3, 0.7])
    batches = [generate_bars([0, 0.1, 0.6]), generate_bars([0.05, 0.2])]
    staged = [*batches[0], *batches[1]]
    rng.shuffle(staged)
    for arrival, version in enumerate(staged):
        version["arrival"] = arrival
    closes = {
        (bar["asset_id"], bar["date"]): bar["close"]
        for bar in [*reversed(staged), *raw]
    }
    expected, last_close = [], {}
    for (asset_id, dt), close in sorted(closes.items()):
        if close:
            expected.append(
                (
                    asset_id,
                    dt,
                    close,
                    (
                        close / last_close[asset_id] - 1
                        if asset_id in last_close
                        else None
                    ),
                )
            )
            last_close[asset_id] = close

    store = make_store(
        dim_asset=[asset(asset_id) for asset_id in asset_ids], raw_price_daily=raw
    )
    clean_prices(store)
    for batch, instrument_limit in zip(batches, (0, len(asset_ids))):
        monkeypatch.setattr(neighbours, "NAMED_INSTRUMENTS", instrument_limit)
        bar_streams.repair_cleaned_bars(
            store, _create_table_df(spark, tables.STAGED_PRICES, batch)
        )
    assert_rows_equal(
        store.read(tables.CLEAN_PRICES).select(
            "asset_id", "date", "close", "daily_return"
        ),
        expected,
    )


def test_batch_without_new_bars_leaves_cleaned_layer_unchanged(spark, make_store):
    store = make_store(
        dim_asset=[asset(A)], raw_price_daily=[make_bar(A, "2024-01-02", 1.0)]
    )
    clean_prices(store)
    initial_version = store.version(tables.CLEAN_PRICES)
    for batch in ([], [make_bar(A, "2024-01-02", 2.0, arrival=1)]):
        bar_streams.repair_cleaned_bars(
            store, _create_table_df(spark, tables.STAGED_PRICES, batch)
        )
    assert store.version(tables.CLEAN_PRICES) == initial_version


def test_late_bar_updates_next_return_and_invalid_earlier_version_reverts_it(
    spark, make_store
):
    closes = {
        "2023-01-02": 5.0,
        "2023-06-01": 10.0,
        "2024-03-04": 40.0,
        "2024-03-05": 40.0,
        "2024-03-06": 44.0,
    }
    store = make_store(
        dim_asset=[asset(A)],
        raw_price_daily=[make_bar(A, dt, close) for dt, close in closes.items()],
    )
    original_df = clean_prices(store).rows

    def apply_batch(*rows):
        batch = spark.createDataFrame(
            make_arrow_table(tables.STAGED_PRICES, rows), tables.STAGED_PRICES.schema
        )
        bar_streams.repair_cleaned_bars(store, batch)

    for _ in range(2):
        apply_batch(
            make_bar(A, "2023-12-01", 20.0, arrival=2),
            make_bar(A, "2023-06-01", 7.0, arrival=3),
        )
    assert_rows_equal(
        store.read(tables.CLEAN_PRICES).select("close", "daily_return", "return_flag"),
        [
            (close, daily_return, "clean")
            for close, daily_return in (
                (5.0, None),
                (10.0, 1.0),
                (20.0, 1.0),
                (40.0, 1.0),
                (40.0, 0.0),
                (44.0, 0.1),
            )
        ],
    )
    apply_batch(make_bar(A, "2023-12-01", 0.0, arrival=1))
    assert_rows_equal(store.read(tables.CLEAN_PRICES), original_df)
