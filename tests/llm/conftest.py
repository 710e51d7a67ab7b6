from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_ROWS

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = """text_hash kept keep_id repeats score fingerprint name level position pieces content words template
    key width start lines spans ids size shard virtual_slot whole keys documents toxic host _salt odd.name""".split()


@pytest.fixture(autouse=True)
def small_tasks(configure) -> None:
    """Force multiple partitions and Arrow batches on small inputs to exercise their boundaries."""
    configure("spark.sql.shuffle.partitions", "4")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")


@pytest.fixture(autouse=True)
def portable_broadcasts(monkeypatch) -> None:
    """Assert that no broadcast references the package, which test workers can import but cluster workers may lack."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert b"panelwright" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture
def make_table(spark) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames with a numeric ID, text columns and one extra column per conflicting name."""

    def _make_table(
        rows: Iterable[tuple], key: str = "doc_id", texts: tuple[str, ...] = ("text",)
    ) -> DataFrame:
        schema = pa.schema(
            [(key, pa.int64()), *((name, pa.string()) for name in texts)]
        )
        df = spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        )
        return df.repartition(3).withColumns(
            {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
        )

    return _make_table


@pytest.fixture
def odd_documents(make_table) -> DataFrame:
    return make_table(EDGE_CASE_ROWS)


@pytest.fixture
def no_documents(make_table) -> DataFrame:
    return make_table([])
