"""Join helpers that handle unexpectedly large inputs and skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.frames import aggregate, observe_metrics
from panelwright.session import checkpoint_reliably, get_shuffle_partitions

BROADCAST_SOURCE_BYTES = 32 * 1024 * 1024
BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 256


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of the sources of ``rows`` from file listings. Unknown sizes count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_if_small(lookup_df: DataFrame, max_fanout: int = 1) -> DataFrame:
    """Broadcast a lookup built from registries, rates or factors if its source tables are small enough.

    Spark greatly overestimates the size of a lookup derived from a join, and would shuffle the daily bars
    as a result. Large source tables fall back to a shuffle join. ``max_fanout`` is the maximum number of
    lookup rows produced per source row.
    """
    return (
        F.broadcast(lookup_df)
        if estimate_source_bytes(lookup_df) * max_fanout <= BROADCAST_SOURCE_BYTES
        else lookup_df
    )


def hint_shuffle_hash(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, for a build side that grows with the data but is always much smaller than the other.

    Neither side is sorted or broadcast. Without the hint, Spark can estimate a derived instrument table
    to be larger than its bars, and broadcast the bars.
    """
    return build_df.hint("shuffle_hash")


def hint_sort_merge(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for sides that scale together. Spark would underestimate and broadcast a checkpoint."""
    return rows.hint("merge")


class CountedCheckpoint:
    """A checkpointed DataFrame with its row count and other metrics collected in the same pass.

    If the rows contain arrays, pass a metric named ``rows`` that counts their elements instead.
    """

    def __init__(self, rows: DataFrame, /, **metrics: str) -> None:
        rows, observation = observe_metrics(rows, {"rows": "count(*)", **metrics})
        self.rows = checkpoint_reliably(rows)
        self.counts = observation.get
        self.is_few = self.counts["rows"] <= BROADCAST_ROWS

    def broadcast_if_few(self, keys: DataFrame) -> DataFrame:
        """Broadcast a narrow projection of the checkpoint if the row count allows, else fall back to a shuffle join."""
        return F.broadcast(keys) if self.is_few else keys


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, since Spark sizes tasks by their input."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), F.expr(key))


def salt_expr(spread_by: str) -> str:
    """Return a deterministic salt that splits a skewed group by the hash of ``spread_by``."""
    return f"pmod(xxhash64({spread_by}), {NUM_SALT_BUCKETS})"


def with_salted_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_expr: str,
    merge_fn: str,
    spread_by: str,
) -> DataFrame:
    """Add the group aggregate ``agg_expr`` to each row, salting the keys to distribute each group across tasks.

    Partial aggregates are computed per salt, merged with the aggregate function ``merge_fn``,
    and joined back on key and salt. Rows with a null key are dropped.
    """
    return with_salted_aggregates(rows, keys, {name: (agg_expr, merge_fn)}, spread_by)


def with_salted_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, tuple[str, str]],
    spread_by: str,
) -> DataFrame:
    """Like :func:`with_salted_aggregate`, for several aggregates given as ``{name: (agg_expr, merge_fn)}``."""
    salted_df = rows.selectExpr("*", f"{salt_expr(spread_by)} AS _salt")
    partials_df = aggregate(
        salted_df,
        [*keys, "_salt"],
        *(f"{agg_expr} AS _{name}" for name, (agg_expr, _) in aggs.items()),
    )
    merge_exprs = (
        f"{merge_fn}(_{name}) OVER (PARTITION BY {', '.join(keys)}) AS {name}"
        for name, (_, merge_fn) in aggs.items()
    )
    return salted_df.join(
        partials_df.selectExpr(*keys, "_salt", *merge_exprs), [*keys, "_salt"]
    ).drop("_salt")


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Each lookup row is replicated only for the salts present in its group, so small groups cost nothing extra.
    """
    salted_df = rows.selectExpr("*", f"{salt_expr(spread_by)} AS _salt")
    replicated_df = (
        salted_df.selectExpr(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")
