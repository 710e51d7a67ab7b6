from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelwright import Store, build_session
from tests.samples import Stopped, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def make_store(spark, tmp_path) -> Callable[..., Store]:
    """Return a factory that builds a store and seeds its source tables with rows keyed by table name."""
    store_ids = count()

    def _make_store(**rows_by_table) -> Store:
        store_id = next(store_ids)
        return Store(
            spark,
            str(tmp_path / f"store-{store_id}"),
            write_tables(tmp_path / f"seed-{store_id}", **rows_by_table),
        )

    return _make_store


@pytest.fixture
def configure(spark) -> Callable[[str, str], None]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[..., None]:
    """Make one write to a table fail after its files are written but before they are published."""
    original_publish = Store._publish

    def inject_failure(table, after_writes: int = 0) -> None:
        write_counter = count()

        def failing_publish(store, written_table, *args, **kwargs):
            if written_table == table and next(write_counter) == after_writes:
                raise Stopped
            original_publish(store, written_table, *args, **kwargs)

        monkeypatch.setattr(Store, "_publish", failing_publish)

    return inject_failure
