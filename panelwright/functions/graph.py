"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import with_salted_aggregate
from panelwright.session import checkpoint_reliably


def connected_components(edges_df: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    Nodes may be of any orderable type. The iteration count is logarithmic in the length of the longest path,
    the edge count never grows, and high-degree nodes are salted across tasks.
    """
    non_loop_edges_df = edges_df.filter(f"{src} <> {dst}")
    star_edges_df = checkpoint_reliably(
        non_loop_edges_df.selectExpr(
            f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
        ).distinct()
    )
    while not _has_converged(star_edges_df):
        star_edges_df = checkpoint_reliably(
            _small_star(_large_star(star_edges_df)).distinct()
        )
    return star_edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "inline(array(struct(node AS centre, root AS neighbour), struct(root AS centre, node AS neighbour)))"
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees_df = aggregate(
        _symmetrize_edges(edges_df),
        ["centre"],
        "count(*) AS edges",
        "bool_or(neighbour < centre) AS points",
    )
    return degrees_df.filter("points AND edges > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    neighbours_df = with_salted_aggregate(
        _symmetrize_edges(edges_df),
        ["centre"],
        "smallest",
        "min(neighbour)",
        "min",
        "neighbour",
    )
    return neighbours_df.filter("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, smallest) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_salted_aggregate(
        edges_df, ["node"], "smallest", "min(root)", "min", "root"
    )
    return neighbours_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )
