"""Rolling-window moments in one vectorised pass over sorted rows, at a cost independent of the window size.

Spark re-aggregates a bounded frame for every row, and subtracting cumulative sums loses precision after any very
large value. This module uses the two-stack algorithm (Tangwongsan, Hirzel and Schneider 2017) with the stacks
flipped at fixed positions: each series is split into window-sized blocks. A window is then a suffix of one
block plus a prefix of the next, and their cumulative moments are merged (Chan, Golub and LeVeque 1979).
Only values inside the window affect its result, and a constant window has moments of exactly zero.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_trailing_moments(
    df: DataFrame,
    partition_by: str,
    order_by: str,
    window_size: int | Mapping[str, int],
    counts: Mapping[str, str],
    moments: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add statistics over each row and the ``window_size - 1`` preceding rows of its ordered window partition.

    ``counts`` maps output names to columns whose non-null values are counted. ``moments`` maps output names to column
    pairs whose co-moment (the sum of products of deviations from the window means) is computed. Both columns of a
    pair must be null on the same rows. ``window_size`` may be set per output name.
    Input that is already partitioned by key and sorted is not shuffled or sorted again. A task holds one batch
    and one window of rows in memory, and the results do not depend on batch boundaries.
    """
    sizes = (
        dict(window_size)
        if isinstance(window_size, Mapping)
        else dict.fromkeys([*counts, *moments], window_size)
    )
    lookback = max(sizes.values()) - 1
    input_cols = list(
        dict.fromkeys(chain(["_place"], counts.values(), *moments.values()))
    )

    def compute_rolling_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        history = np.empty((len(input_cols), 0))
        for batch in batches:
            buffer = np.hstack([history, _from_arrow(batch.select(input_cols))])
            windows = {
                size: _RollingWindows(dict(zip(input_cols, buffer)), size)
                for size in set(sizes.values())
            }
            results = {
                name: windows[sizes[name]].count(column)
                for name, column in counts.items()
            }
            with np.errstate(over="ignore", invalid="ignore"):
                results |= {
                    name: windows[sizes[name]].moment(*pair)
                    for name, pair in moments.items()
                }
            batch = batch.drop_columns("_place")
            for name, values in results.items():
                batch = batch.append_column(name, _to_arrow(values[history.shape[1] :]))
            history = buffer[:, max(buffer.shape[1] - lookback, 0) :]
            yield batch

    indexed = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) - 1 AS _place",
    )
    stat_exprs = (
        *(f"bigint(NULL) AS {name}" for name in counts),
        *(f"double(NULL) AS {name}" for name in moments),
    )
    sorted_df = indexed.sortWithinPartitions(
        *map(str.strip, f"{partition_by}, {order_by}".split(","))
    )
    return sorted_df.mapInArrow(
        compute_rolling_stats, df.selectExpr("*", *stat_exprs).schema
    )


def _from_arrow(columns: pa.RecordBatch) -> np.ndarray:
    """Return one row of doubles per column, with NaN for null.

    Arrow's usual conversions would import pandas in every worker.
    """
    return columns.to_tensor(null_to_nan=True, row_major=False).to_numpy().T


def _to_arrow(values: np.ndarray) -> pa.Array:
    buffers = np.packbits(~np.isnan(values), bitorder="little"), values
    return pa.Array.from_buffers(
        pa.from_numpy_dtype(values.dtype), len(values), list(map(pa.py_buffer, buffers))
    )


class _RollingWindows:
    """Per-row windows: a prefix (``head``) of the row's block plus, if needed, a suffix (``tail``) of the prior one."""

    def __init__(self, columns: Mapping[str, np.ndarray], window_size: int) -> None:
        position = columns["_place"].astype(np.int64)
        index = np.arange(len(position))
        bounds = np.append(
            np.flatnonzero((position % window_size == 0) | (index == 0)), len(position)
        )
        self._head = _CumulativeStats(columns, bounds, 1)
        self._tail = _CumulativeStats(columns, len(position) - bounds[::-1], -1)
        self._oldest = np.maximum(index - (window_size - 1), 0)
        self._has_tail = (position >= window_size) & ((position + 1) % window_size > 0)

    def count(self, column: str) -> np.ndarray:
        return self._head.counts(column) + self._of_tail(self._tail.counts(column))

    def moment(self, x: str, y: str) -> np.ndarray:
        head_count = self._head.counts(x)
        tail_count = self._of_tail(self._tail.counts(x))
        within = self._head.moments(x, y) + self._of_tail(self._tail.moments(x, y))
        between = (
            self._gap(x)
            * self._gap(y)
            * (head_count * tail_count / np.maximum(head_count + tail_count, 1))
        )
        return within + np.where(head_count * tail_count > 0, between, 0)

    def _gap(self, column: str) -> np.ndarray:
        (head_origin, head_mean, _), (tail_origin, tail_mean, _) = self._head.means(
            column
        ), self._tail.means(column)
        return (head_origin - self._of_tail(tail_origin)) + (
            head_mean - self._of_tail(tail_mean)
        )

    def _of_tail(self, reversed_stats: np.ndarray) -> np.ndarray:
        return np.where(self._has_tail, reversed_stats[::-1][self._oldest], 0)


class _CumulativeStats:
    """Cumulative statistics within each block, computed and returned in ``step`` order: forwards or backwards."""

    def __init__(
        self, columns: Mapping[str, np.ndarray], bounds: np.ndarray, step: int
    ) -> None:
        self._columns = columns
        self._bounds = bounds
        self._step = step
        self.counts, self.means = cache(self._counts), cache(self._means)

    def moments(self, x: str, y: str) -> np.ndarray:
        """Return cumulative co-moments by summing Welford increments, which avoids subtracting large totals."""
        counts = self.counts(x)
        return self._running(
            self.means(x)[2] * self.means(y)[2] * (counts / np.maximum(counts - 1, 1))
        )

    def _counts(self, column: str) -> np.ndarray:
        return self._running(np.isfinite(self._values(column)).astype(np.int64))

    def _means(self, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's first value, the cumulative mean relative to it, and each value's deviation from the mean.

        Shifting by the first value preserves precision for a nearly constant series.
        """
        values = self._values(column)
        is_valid = np.isfinite(values)
        valid_idx = np.append(np.flatnonzero(is_valid), len(values) - 1)
        origins = np.repeat(
            values[valid_idx[np.searchsorted(valid_idx, self._bounds[:-1])]],
            np.diff(self._bounds),
        )
        offsets = np.where(is_valid, values - origins, 0)
        means = self._running(offsets) / np.maximum(self.counts(column), 1)
        return origins, means, np.where(is_valid, offsets - means, 0)

    def _values(self, column: str) -> np.ndarray:
        return self._columns[column][:: self._step]

    def _running(self, values: np.ndarray) -> np.ndarray:
        sums = np.empty_like(values)
        for start, end in pairwise(self._bounds.tolist()):
            values[start:end].cumsum(out=sums[start:end])
        return sums
