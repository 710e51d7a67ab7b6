"""Tests for listing and reading a landing folder on the executors, using synthetic responses."""

import os
from datetime import datetime

import pytest

from panelwright import tables
from panelwright.plans.ingest import land_files
from panelwright.sources import landing
from panelwright.sources.landing import list_responses, read_landing_folder
from panelwright.sources.market_data import payload_load_log
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows


@pytest.fixture
def drop(tmp_path):
    """Provide a function that writes a response file to the landing folder and returns the folder's path."""
    root = tmp_path / "landing zone"
    root.mkdir()

    def write_response(
        exchange_code, filename, content=b"[]", feed="prices", vintage="v1"
    ):
        path = (
            root
            / f"vintage_id={vintage}/data_type={feed}/exchange_code={exchange_code}/{filename}"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (86_400, 86_400))
        return str(root)

    return write_response


def test_lists_one_folder_per_task_and_distributes_reads_across_all_tasks(spark, drop):
    for arrival in range(200):
        folder = drop(
            "US" if arrival > 1 else f"X%2B{arrival}",
            f"{arrival}_key.json",
            f"[{arrival}]".encode(),
        )
    files = list_responses(spark, f"file:{folder}")
    assert "BatchScan landing_folders" in get_physical_plan(
        files
    ) and "LocalTableScan" not in get_physical_plan(files)
    partitions = files.selectExpr("exchange_code", "spark_partition_id()").distinct()
    assert collect_sorted_rows(partitions) == [("US", 0), ("X+0", 1), ("X+1", 2)]
    rows = collect_sorted_rows(
        read_landing_folder(spark, folder), "arrival", "body", "spark_partition_id()"
    )
    assert sorted(row[:2] for row in rows) == [(n, f"[{n}]") for n in range(200)]
    assert len({partition_id for *_, partition_id in rows}) == 8


def test_empty_and_corrupt_files_are_logged_as_failed(spark, drop, monkeypatch):
    monkeypatch.setattr(landing, "_BYTES_PER_BATCH", 1)
    for arrival in range(30):
        folder = drop(
            "US", f"{arrival}_A.json", [b"", b"\xff[", b"[]"][arrival % 3], "splits"
        )
    drop("US", "31_A.json.partial")
    payloads = read_landing_folder(spark, folder)
    statuses = payload_load_log(payloads).select("arrival", "status")
    assert_rows_equal(
        statuses, [(n, "ok" if n % 3 == 2 else "failed") for n in range(30)]
    )
    assert set(collect_sorted_rows(payloads, "fetched_at")) == {(datetime(1970, 1, 2),)}


def test_land_files_adds_only_new_arrivals_and_prefers_non_empty_files(
    make_store, drop, tmp_path
):
    store = make_store()
    assert land_files(store, str(tmp_path / "landing zone")).counts == {"added": 0}
    drop("US", "1_A.json", b"")
    assert land_files(store, drop("US", "1_B.json", b"[1]")).counts == {"added": 1}
    drop("US", "1_B.json", b"[9]")
    assert land_files(store, drop("LN", "2_C.json", b"[2]")).counts == {"added": 1}
    assert collect_sorted_rows(store.read(tables.PAYLOADS), "body") == [
        ("[1]",),
        ("[2]",),
    ]


def test_file_listing_prunes_by_vintage_feed_and_exchange(spark, make_store, drop):
    drop("US", "1_A.json", vintage="v1")
    drop("US", "2_A.json", vintage="v2")
    drop("X%2B", "3_A.json", vintage="v2")
    folder = drop("US", "4_A.json", feed="splits", vintage="v2")
    files = list_responses(spark, folder, vintages=["v2"], feeds=["prices"])
    assert collect_sorted_rows(files, "arrival", "spark_partition_id()") == [
        (2, 0),
        (3, 1),
    ]
    assert list_responses(spark, folder, exchanges=[]).isEmpty()
    assert collect_sorted_rows(
        land_files(make_store(), folder, exchanges=["X+"]).rows, "arrival"
    ) == [(3,)]
    with pytest.raises(TypeError):
        list_responses(spark, folder, vintages="v2")


def test_file_listing_skips_arrival_numbers_that_overflow_bigint(spark, drop):
    drop("US", f"{2**63}_A.json")
    assert collect_sorted_rows(
        list_responses(spark, drop("US", f"{2**63 - 1}_A.json")), "arrival"
    ) == [(2**63 - 1,)]
