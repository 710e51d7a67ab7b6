"""Deduplication and key filtering for tables without unique constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.conventions import MONTH_EXPR
from panelwright.functions.daymask import build_day_masks
from panelwright.functions.frames import aggregate
from panelwright.functions.joins import (
    CountedCheckpoint,
    hint_shuffle_hash,
    estimate_source_bytes,
)
from panelwright.functions.text import literal

SMALL_TABLE_BYTES = 1024 * 1024
# A batch's Bloom filter has one 64-bit word per KEYS_PER_WORD keys, capped so it can always be broadcast.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 500_000


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined before the shuffle.
    """
    value_cols = ", ".join(name for name in rows.columns if name not in key)
    deduplicated_df = aggregate(
        rows,
        key,
        f"min_by(struct({value_cols}), struct({', '.join(order_by)})) AS _winner",
    )
    return deduplicated_df.selectExpr(*key, "_winner.*")


def filter_new_records(
    incoming_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``.

    Updates are small relative to the target table, so this avoids shuffling all of the table's keys. A small
    batch has its keys broadcast. For a large batch, the table's dates are first aggregated into monthly bitmasks.
    """
    if estimate_source_bytes(existing_df) <= SMALL_TABLE_BYTES:
        return incoming_df.join(existing_df.selectExpr(*key), list(key), "left_anti")
    batch = KeyedBatch(incoming_df, key)
    if batch.is_few or "date" not in key:
        return batch.rows.join(
            batch.narrow(existing_df).selectExpr(*key), list(key), "left_anti"
        )
    series_key = [name for name in key if name != "date"]
    with_month_df = batch.rows.selectExpr("*", MONTH_EXPR)
    with_mask_df = with_month_df.join(
        build_day_masks(batch.in_range(existing_df), series_key),
        [*series_key, "month"],
        "left",
    )
    return with_mask_df.filter(
        "days IS NULL OR bit_get(days, dayofmonth(date)) = 0"
    ).selectExpr(*incoming_df.columns)


class KeyedBatch(CountedCheckpoint):
    """A checkpointed batch whose row count, key ranges and months are used to prune scans of a large table."""

    def __init__(self, rows: DataFrame, key: Sequence[str], /, **metrics: str) -> None:
        metrics |= {
            f"{agg_fn}_{name}": f"string({agg_fn}({name}))"
            for name in key
            for agg_fn in ("min", "max")
        }
        for date_col in {"date", "month"}.intersection(key):
            metrics["months"] = (
                f"array_join(collect_set(string(trunc({date_col}, 'month'))), ' ')"
            )
        super().__init__(rows, **metrics)
        self._types = {name: dtype for name, dtype in rows.dtypes if name in key}

    def in_range(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the batch's range in each key column, and its ``month`` to the batch's months.

        Spark pushes these simple predicates down for monthly partition pruning and statistics-based file skipping.
        """
        predicates = [
            f"{name} {operator} CAST({literal(bound)} AS {dtype})"
            for name, dtype in self._types.items()
            for operator, bound in (
                (">=", self.counts[f"min_{name}"]),
                ("<=", self.counts[f"max_{name}"]),
            )
            if bound is not None
        ]
        if self.counts.get("months") and "month" in table.columns:
            predicates.append(
                f"month IN ({', '.join(f'DATE {literal(m)}' for m in self.counts['months'].split())})"
            )
        return table.filter(" AND ".join(predicates) or "false")

    def narrow(self, table: DataFrame) -> DataFrame:
        """Semi-join ``table`` to the batch's keys, shuffling very few non-matching rows."""
        candidates_df = (
            self.in_range(table)
            if self.is_few
            else self._sifted(self.in_range(table), "left_semi")
        )
        return candidates_df.join(self._keys, list(self._types), "left_semi")

    def without(self, table: DataFrame) -> DataFrame:
        """Anti-join ``table`` to the batch's keys. For a large batch, it is scanned twice to minimize the shuffle."""
        if self.is_few:
            return table.join(self._keys, list(self._types), "left_anti")
        false_positives_df = self._sifted(table, "left_semi").join(
            self._keys, list(self._types), "left_anti"
        )
        return false_positives_df.unionByName(self._sifted(table, "left_anti"))

    def _sifted(self, table: DataFrame, how: str) -> DataFrame:
        """Join ``table`` to a Bloom filter of the batch's keys, which has a few false positives but no false negatives."""
        key_exprs = ", ".join(
            f"try_cast({name} AS {dtype})" for name, dtype in self._types.items()
        )
        word_index = f"pmod(xxhash64({key_exprs}), {min(self.counts['rows'] // KEYS_PER_WORD + 1, MAX_FILTER_WORDS):d})"
        bitmask = " | ".join(
            f"shiftleft(1L, shiftright(hash({key_exprs}), {shift}) & 63)"
            for shift in (0, 6, 12)
        )
        bloom_df = aggregate(
            self.rows, [f"{word_index} AS _word"], f"bit_or({bitmask}) AS _bits"
        )
        return table.join(
            F.broadcast(bloom_df),
            F.expr(f"_word = {word_index} AND (~_bits & ({bitmask})) = 0"),
            how,
        )

    @property
    def _keys(self) -> DataFrame:
        keys_df = self.rows.selectExpr(*self._types)
        return F.broadcast(keys_df) if self.is_few else hint_shuffle_hash(keys_df)
