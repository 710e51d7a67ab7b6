"""Look up the stored bars adjacent to a micro-batch of streamed bars without scanning full price histories.

A new bar's return depends on the previous valid bar, and the next valid bar's return depends on it. These neighbours
are almost always in the same or an adjacent month, so only those partitions are read first. If a neighbour is missing,
as for a new listing or after a trading halt, the search is extended for that instrument and in that direction only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.conventions import ASSET_DATE_WINDOW, MONTH_EXPR
from panelwright.functions.frames import aggregate, union_all
from panelwright.functions.joins import CountedCheckpoint, hint_shuffle_hash
from panelwright.functions.keyed import KeyedBatch, deduplicate_by_key
from panelwright.functions.text import isin_expr, literal
from panelwright.operators.cleaning import IS_VALID_BAR
from panelwright.session import checkpoint_reliably

# Maximum number of asset IDs to push down as a scan filter, which lets Parquet skip other instruments' pages.
NAMED_INSTRUMENTS = 1000

_VALUE_COLUMNS = (*tables.PRICE_FIELDS, "volume")
_ASSET_MONTH_KEY = ["asset_id", "month"]
_BOUNDARY_OPERATORS = {"open_before": "<", "open_after": ">"}


def get_bars_with_neighbours(
    arrived: DataFrame, raw: DataFrame, earlier: DataFrame
) -> DataFrame:
    """Return the deduplicated ``arrived`` bars, plus enough surrounding bars to include their valid neighbours.

    A ``raw`` bar takes precedence over streamed versions, which are ranked by lowest ``arrival`` across ``arrived`` and
    ``earlier``. Both ``raw`` and ``earlier`` must have a ``month`` column. ``is_touched`` flags bars the batch may have
    changed, and ``was_known`` flags bars already present in either table.
    """
    near_df = checkpoint_reliably(
        _select_affected_bars(
            _deduplicate_versions(_get_nearby_versions(arrived, raw, earlier))
        )
    )
    far_df = _deduplicate_versions(
        _get_versions_beyond_boundaries(_find_open_boundaries(near_df), raw, earlier)
    )
    # Only the nearby months were read in full, so prefer their version when both lookups return the same bar.
    combined_df = union_with_origin(
        near=near_df.select(*far_df.columns), far=far_df
    ).repartition("asset_id")
    return deduplicate_by_key(combined_df, tables.BAR_KEY, ["origin = 'far'"]).drop(
        "origin"
    )


def union_with_origin(**dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, adding an ``origin`` column that holds each one's keyword name."""
    return union_all(
        df.selectExpr("*", f"'{origin}' AS origin") for origin, df in dfs.items()
    )


def _get_nearby_versions(
    arrived: DataFrame, raw: DataFrame, earlier: DataFrame
) -> DataFrame:
    nearby_months_expr = (
        "explode(array(add_months(month, -1), month, add_months(month, 1))) AS month"
    )
    nearby_months_df = (
        arrived.selectExpr("asset_id", MONTH_EXPR)
        .selectExpr("asset_id", nearby_months_expr)
        .distinct()
    )
    month_keys = KeyedBatch(nearby_months_df, _ASSET_MONTH_KEY)
    return _union_versions(
        month_keys.narrow(raw), earlier=month_keys.narrow(earlier), arrived=arrived
    )


def _select_affected_bars(bars_df: DataFrame) -> DataFrame:
    """Return the touched bars and their nearest valid neighbours, each with its previous and next valid dates."""
    date_exprs = {
        "date": f"IF({IS_VALID_BAR}, date, NULL)",
        "touched": "IF(is_touched, date, NULL)",
    }
    windowed_df = bars_df.selectExpr(
        "*",
        *(
            f"lag({expr}) IGNORE NULLS OVER ({ASSET_DATE_WINDOW}) AS previous_{name}"
            for name, expr in date_exprs.items()
        ),
        *(
            f"lead({expr}) IGNORE NULLS OVER ({ASSET_DATE_WINDOW}) AS next_{name}"
            for name, expr in date_exprs.items()
        ),
    )
    follows_touched = "previous_touched >= coalesce(previous_date, previous_touched)"
    precedes_touched = "next_touched <= coalesce(next_date, next_touched)"
    affected_df = windowed_df.filter(
        f"is_touched OR ({IS_VALID_BAR} AND ({follows_touched} OR {precedes_touched}))"
    )
    return affected_df.drop("previous_touched", "next_touched")


def _find_open_boundaries(near: DataFrame) -> DataFrame:
    """Return the instruments with a missing neighbour and the boundary months beyond which to search for it."""
    return aggregate(
        near.filter("is_touched").selectExpr("*", MONTH_EXPR),
        ["asset_id"],
        "max(IF(previous_date >= add_months(month, -1), NULL, add_months(month, -1))) AS open_before",
        "min(IF(next_date < add_months(month, 2), NULL, add_months(month, 1))) AS open_after",
    ).filter("coalesce(open_before, open_after) IS NOT NULL")


def _get_versions_beyond_boundaries(
    boundaries_df: DataFrame, raw: DataFrame, earlier: DataFrame
) -> DataFrame:
    """Return bar versions beyond the open boundaries. Today's bars always search forward but match no partitions."""
    bound_exprs = {
        "open_before": "string(max(open_before))",
        "open_after": "string(min(open_after))",
    }
    boundaries = CountedCheckpoint(
        boundaries_df,
        **bound_exprs,
        **{f"n_{side}": f"count({side})" for side in _BOUNDARY_OPERATORS},
    )

    def build_scan_predicate(side: str) -> str:
        month_predicate = (
            f"month {_BOUNDARY_OPERATORS[side]} DATE {literal(boundaries.counts[side])}"
        )
        if boundaries.counts[f"n_{side}"] > NAMED_INSTRUMENTS:
            return month_predicate
        asset_ids = [
            asset_id
            for (asset_id,) in boundaries.rows.filter(f"{side} IS NOT NULL")
            .select("asset_id")
            .collect()
        ]
        return f"{month_predicate} AND {isin_expr('asset_id', asset_ids)}"

    scan_predicate = (
        " OR ".join(
            build_scan_predicate(side)
            for side in _BOUNDARY_OPERATORS
            if boundaries.counts[side]
        )
        or "false"
    )
    boundary_predicate = " OR ".join(
        f"month {comparison} {side}" for side, comparison in _BOUNDARY_OPERATORS.items()
    )

    def filter_beyond_boundaries(df: DataFrame) -> DataFrame:
        bars_df = df.filter(scan_predicate)
        if boundaries.is_few:
            return bars_df.join(
                boundaries.broadcast_if_few(boundaries.rows), "asset_id"
            ).filter(boundary_predicate)
        # Too many boundaries to broadcast, so shuffle-join them to distinct instrument-months rather than to every bar.
        months_df = (
            bars_df.select(*_ASSET_MONTH_KEY)
            .distinct()
            .join(hint_shuffle_hash(boundaries.rows), "asset_id")
            .filter(boundary_predicate)
        )
        return KeyedBatch(months_df.select(*_ASSET_MONTH_KEY), _ASSET_MONTH_KEY).narrow(
            bars_df
        )

    return _union_versions(
        _prune_to_month_boundaries(filter_beyond_boundaries(raw)),
        earlier=filter_beyond_boundaries(earlier),
    )


def _prune_to_month_boundaries(raw: DataFrame) -> DataFrame:
    """Reduce each month to its first and last valid bar before the shuffle. Keep invalid bars to override streamed ones."""
    boundary_structs = (
        f"struct({agg_func}(date) AS date, {', '.join(f'{agg_func}_by({name}, date) AS {name}' for name in _VALUE_COLUMNS)})"
        for agg_func in ("min", "max")
    )
    group_keys = ["asset_id", "month", f"IF({IS_VALID_BAR}, NULL, date)"]
    monthly_df = aggregate(
        raw, group_keys, f"array({', '.join(boundary_structs)}) AS edges"
    )
    return monthly_df.selectExpr("asset_id", "inline(array_distinct(edges))")


def _union_versions(raw: DataFrame, **streamed_dfs: DataFrame) -> DataFrame:
    dfs = {"raw": raw.selectExpr("*", "bigint(NULL) AS arrival"), **streamed_dfs}
    return union_with_origin(
        **{
            origin: df.selectExpr(*tables.BAR_KEY, *_VALUE_COLUMNS, "arrival")
            for origin, df in dfs.items()
        }
    )


def _deduplicate_versions(versions_df: DataFrame) -> DataFrame:
    """Return one row per bar, partitioned by instrument for downstream windows. Duplicate versions have no effect."""
    return aggregate(
        versions_df.repartition("asset_id"),
        tables.BAR_KEY,
        f"min_by(struct({', '.join(_VALUE_COLUMNS)}), struct(origin <> 'raw', arrival)) AS bar",
        "bool_or(origin = 'arrived') AND NOT bool_or(origin = 'raw') AS is_touched",
        "bool_or(origin <> 'arrived') AS was_known",
    ).selectExpr("* EXCEPT (bar)", "bar.*")
