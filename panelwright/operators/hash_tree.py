"""Diff two builds of the cleaned layer by traversing a hash tree (Merkle 1987).

The tree has a node per exchange, per instrument and per instrument-month. Identical builds are detected from one row
per exchange, and only bars in mismatched months are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright import tables
from panelwright.conventions import MONTH_EXPR
from panelwright.functions.frames import aggregate, to_columns
from panelwright.functions.joins import hint_shuffle_hash
from panelwright.functions.keyed import KeyedBatch
from panelwright.operators.provenance import BAR_DIGESTS, MERGED_DIGESTS

EXCHANGE_LEVEL = 1
INSTRUMENT_LEVEL = 2
MONTH_LEVEL = 3
CHANGES = ("added", "removed", "changed")
# Allow for rounding differences in returns between builds.
RETURN_TOLERANCE = 1e-12

_NODE_KEYS = {
    EXCHANGE_LEVEL: ["exchange_code"],
    INSTRUMENT_LEVEL: ["asset_id"],
    MONTH_LEVEL: ["asset_id", "month"],
}
_RETURNS = ("daily_return", "log_return")
_COMPARED_COLUMNS = (*tables.PRICE_FIELDS, "volume", *_RETURNS, "return_flag")


def build_hash_tree(cleaned: DataFrame) -> DataFrame:
    """Build all tree nodes, each with the row count, date range and digests of its bars, without shuffling bars."""
    leaf_nodes = aggregate(
        cleaned, ["exchange_code", "asset_id", MONTH_EXPR], *BAR_DIGESTS
    )
    path_columns = ["exchange_code", "asset_id", "month"]
    nodes = leaf_nodes.groupingSets(
        [path_columns[:level] for level in _NODE_KEYS], *path_columns
    )
    level = f"{MONTH_LEVEL} - grouping(asset_id) - grouping(month) AS level"
    return nodes.agg(*to_columns(level, *MERGED_DIGESTS)).selectExpr(
        *tables.HASH_TREE.columns
    )


def diff_months(old_tree: DataFrame, new_tree: DataFrame) -> KeyedBatch:
    """Return the instrument-months that differ between two trees, pruning subtrees whose roots match."""
    fingerprint = "struct(n_rows, digest_1, digest_2)"
    nodes = old_tree.unionByName(new_tree)
    candidate_nodes = nodes
    for level, key_columns in _NODE_KEYS.items():
        match_expr = (
            f"count(*) = 2 AND min({fingerprint}) = max({fingerprint}) AS agree"
        )
        compared = aggregate(
            candidate_nodes.filter(f"level = {level}"), key_columns, match_expr
        )
        mismatched_keys = KeyedBatch(
            compared.filter("NOT agree").select(*key_columns), key_columns
        )
        candidate_nodes = mismatched_keys.narrow(nodes)
    return mismatched_keys


def diff_bars(
    old_bars: DataFrame, new_bars: DataFrame, months: KeyedBatch
) -> DataFrame:
    """Return the bars in ``months`` that were added, removed or changed between builds, listing changed columns."""
    # Use the instrument as the only join key to match a stored build's bucketing: only the month lists are shuffled.
    candidates = hint_shuffle_hash(
        aggregate(months.rows, ["asset_id AS suspect"], "collect_list(month) AS months")
    )
    join_condition = F.expr("asset_id = suspect AND array_contains(months, month)")

    def prepare_side(bars: DataFrame, alias: str) -> DataFrame:
        struct_expr = (
            f"struct(exchange_code, {', '.join(_COMPARED_COLUMNS)}) AS {alias}"
        )
        candidate_bars = months.in_range(bars.selectExpr("*", MONTH_EXPR)).join(
            candidates, join_condition, "left_semi"
        )
        return candidate_bars.selectExpr(*tables.BAR_KEY, struct_expr)

    def changed_column_expr(column: str) -> str:
        within_tolerance = (
            f"abs(old.{column} - new.{column}) <= {RETURN_TOLERANCE}D"
            if column in _RETURNS
            else "false"
        )
        return (
            f"IF(old.{column} <=> new.{column} OR {within_tolerance}, NULL, '{column}')"
        )

    changed_columns = (
        f"concat_ws(',', {', '.join(map(changed_column_expr, _COMPARED_COLUMNS))})"
    )
    joined = prepare_side(old_bars, "old").join(
        prepare_side(new_bars, "new"), list(tables.BAR_KEY), "full"
    )
    return joined.selectExpr(
        *tables.BAR_KEY,
        "coalesce(new.exchange_code, old.exchange_code) AS exchange_code",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(change = 'changed', {changed_columns}, NULL) AS changed_columns",
        "old.daily_return AS old_return",
        "new.daily_return AS new_return",
    ).filter("changed_columns IS DISTINCT FROM ''")


def summarise_diff(
    old_tree: DataFrame, new_tree: DataFrame, differences: DataFrame
) -> DataFrame:
    """Return an ``agree`` flag and bar counts by change type for every exchange in either build."""
    exchanges = (
        old_tree.unionByName(new_tree)
        .filter(f"level = {EXCHANGE_LEVEL}")
        .select("exchange_code")
    )
    return aggregate(
        differences.unionByName(exchanges, allowMissingColumns=True),
        ["exchange_code"],
        "count(change) = 0 AS agree",
        *(
            f"count_if(change = '{change_type}') AS n_{change_type}"
            for change_type in CHANGES
        ),
    )
