"""Helpers for processing Arrow batches of text in Python with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelwright.llm.corpus import TEXT_EXPR

S = TypeVar("S")
T = TypeVar("T")

CHUNK_BYTES = 4 * 1024 * 1024


def apply_text_udf(function: Callable[[str], Any], result_type: str) -> Column:
    """Apply ``function`` to the ``text`` column as an Arrow UDF, materialising one Python string at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    return F.arrow_udf(apply, spark_type)(F.expr(TEXT_EXPR))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch.slice(start, end - start)


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split ``sizes`` into half-open index ranges. No range exceeds ``target_size`` by more than its last element."""
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_size, return_index=True)
    return zip(starts.tolist(), [*starts[1:].tolist(), len(sizes)])


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that caches ``factory(source)`` across the tasks of a Python worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        worker_cache = broadcast.value
        if "built" not in worker_cache:
            worker_cache["built"] = factory(worker_cache["source"])
        return worker_cache["built"]

    return get_or_build


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting at zero and ending at their total."""
    sizes = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
