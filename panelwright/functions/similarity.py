"""Exact weighted Jaccard similarity joins on token sets, without comparing all pairs.

Tokens are sorted by ascending frequency. Sufficiently similar sets must share a token in their prefixes, so the prefix
filter joins only on those (Chaudhuri, Ganti and Kaushik 2006). A positional filter on the remaining weight then
prunes most other candidates (Xiao et al. 2008). Identical token sets are deduplicated before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import (
    CountedCheckpoint,
    hint_sort_merge,
    salted_left_join,
    with_salted_aggregate,
)
from panelwright.session import checkpoint_reliably

# The filters scale the threshold by this factor so that rounding errors never drop a matching pair.
_TOLERANCE_FACTOR = 1 - 1e-9


class WeightedSets:
    """IDF-weighted sets of ``tokens``. Adds a ``set_id`` to ``records``.

    A token that occurs in k of N records has weight ln(1 + N / k).
    """

    def __init__(self, records: DataFrame, tokens: str) -> None:
        tokenised = records.selectExpr(
            "*", f"sort_array(array_distinct({tokens})) AS _tokens"
        )
        checkpoint = CountedCheckpoint(
            tokenised.selectExpr("*", "sha2(to_json(_tokens), 256) AS set_id")
        )
        self.records = checkpoint.rows.drop("_tokens")
        sets = aggregate(checkpoint.rows, ["set_id", "_tokens"], "count(*) AS n")
        members = sets.selectExpr("set_id", "n", "explode(_tokens) AS token")
        frequencies = with_salted_aggregate(
            hint_sort_merge(members),
            ["token"],
            "k",
            "sum(n)",
            "sum",
            spread_by="set_id",
        )
        member_expr = (
            f"struct(k, token, ln(1 + {checkpoint.counts['rows']} / k) AS weight)"
        )
        self._sets = checkpoint_reliably(
            aggregate(
                frequencies,
                ["set_id"],
                f"sort_array(collect_list({member_expr})) AS members",
            )
        )

    def candidates(
        self,
        left: DataFrame,
        right: DataFrame,
        block_keys: Sequence[str],
        threshold: float,
    ) -> DataFrame:
        """Return the ``left_set`` and ``right_set`` pairs in each block that pass the prefix and positional filters.

        Both inputs must have a ``set_id`` column.
        """
        relaxed_threshold = threshold * _TOLERANCE_FACTOR
        members = self._sets.selectExpr(
            "set_id", "posexplode(members) AS (place, member)"
        ).selectExpr(
            "set_id",
            "member.token",
            "sum(member.weight) OVER (PARTITION BY set_id ORDER BY place DESC) AS rest",
            "sum(member.weight) OVER (PARTITION BY set_id) AS total",
        )
        prefix_tokens = members.filter(f"rest >= {relaxed_threshold}D * total")
        prefixes = aggregate(
            prefix_tokens,
            ["set_id"],
            "collect_list(struct(token, rest, total)) AS prefix",
        )

        def explode_prefixes(df: DataFrame, side: str) -> DataFrame:
            sets = hint_sort_merge(df.select(*block_keys, "set_id"))
            with_prefixes = salted_left_join(
                sets, prefixes, ["set_id"], ", ".join(block_keys)
            )
            prefix_expr = f"inline(prefix) AS (token, {side}_rest, {side}_total)"
            return with_prefixes.selectExpr(
                *block_keys, f"set_id AS {side}_set", prefix_expr
            )

        matches = explode_prefixes(left, "left").join(
            hint_sort_merge(explode_prefixes(right, "right")), [*block_keys, "token"]
        )
        candidate_pairs = matches.filter(
            f"least(left_rest, right_rest) >= {relaxed_threshold / (1 + relaxed_threshold)}D * (left_total + right_total)"
        )
        return candidate_pairs.select(*block_keys, "left_set", "right_set").distinct()

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        block_keys: Sequence[str],
        threshold: float,
    ) -> DataFrame:
        """Return the :meth:`candidates` whose weighted Jaccard ``similarity`` exceeds ``threshold``."""
        pairs = checkpoint_reliably(self.candidates(left, right, block_keys, threshold))
        pair_key = ", ".join([*block_keys, "left_set", "right_set"])
        for side in ("left", "right"):
            members = self._sets.selectExpr(
                f"set_id AS {side}_set", f"members AS {side}_members"
            )
            pairs = salted_left_join(
                hint_sort_merge(pairs), members, [f"{side}_set"], pair_key
            )
        intersection_weight, union_weight = (
            f"reduce(sort_array({operation}(left_members, right_members)), 0D, (total, one) -> total + one.weight)"
            for operation in ("array_intersect", "array_union")
        )
        scored = pairs.selectExpr(
            *block_keys,
            "left_set",
            "right_set",
            f"{intersection_weight} / {union_weight} AS similarity",
        )
        return scored.filter(f"similarity > {threshold}D")
