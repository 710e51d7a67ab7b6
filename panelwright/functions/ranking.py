"""Exact ranks and order statistics for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from panelwright.functions.frames import aggregate, to_columns
from panelwright.session import checkpoint_reliably


def with_group_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group by ``order_by``, and the group size ``n``.

    A ranking window would send a whole group to one task. Instead, rows are range-partitioned by the group and
    sort columns, numbered within each partition, and offset by the group's row count in earlier partitions.
    End ``order_by`` with a unique column so that ties are distributed too. Group columns must not be null.
    The input is read twice, once to sample the range boundaries, so materialize it if it is expensive to compute.
    """
    sort_cols = to_columns(*group_by, *order_by)
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = checkpoint_reliably(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _id",
        )
    )
    # This window runs over one summary row per group and partition, not the full dataset.
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    offsets_df = aggregate(
        indexed_df, [*group_by, "_slice"], "count(*) AS _size", "max(_id) AS _last_id"
    ).selectExpr(
        *group_by,
        "_slice",
        f"sum(_size) OVER ({partition_clause} ORDER BY _slice) - _last_id AS _offset",
        f"sum(_size) OVER ({partition_clause}) AS n",
    )
    return indexed_df.join(offsets_df, [*group_by, "_slice"]).selectExpr(
        *df.columns, "_id + _offset AS rank", "n"
    )


def quantile_bucket(num_buckets: int) -> str:
    """Return the 1-based equal-frequency bucket of a row ranked by :func:`with_group_rank`."""
    return f"int({num_buckets} * (rank - 1) div n + 1)"


def percentile_of_ranked(value: str, quantile: float) -> str:
    """Aggregate a group ranked by :func:`with_group_rank` to its exact, linearly interpolated percentile."""
    # Use decimal arithmetic so that integer positions are not affected by floating-point error.
    position = f"CAST({quantile} AS decimal(13, 12)) * (n - 1)"
    lower = f"max(IF(rank - 1 = floor({position}), {value}, NULL))"
    upper = f"max(IF(rank - 1 = ceil({position}), {value}, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def get_top_n(df: DataFrame, n: int, rank_by: str, tiebreaker: str) -> DataFrame:
    """Return the top ``n`` rows by ``rank_by`` with a 1-based ``place``. Only those rows move to a single partition."""
    top_df = df.orderBy(*to_columns(f"-{rank_by}", tiebreaker)).limit(n)
    collected_df = top_df.selectExpr(
        f"sort_array(collect_list(struct(-{rank_by}, {tiebreaker}, struct(*) AS entry))) AS best"
    )
    return collected_df.selectExpr(
        "posexplode(best.entry) AS (above, entry)"
    ).selectExpr("above + 1 AS place", "entry.*")
