"""Fuzzy name matching between successive listings, and merging of the linked entities.

Entity resolution links listings without an ISIN only on an exact name match. Firms may add a word or drop a suffix
when they change ticker, so these links tolerate small differences and carry a confidence score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwright import tables
from panelwright.functions.frames import aggregate, create_literal_df, filter_isin
from panelwright.functions.joins import (
    hint_sort_merge,
    with_salted_aggregate,
    with_salted_aggregates,
)
from panelwright.functions.similarity import WeightedSets
from panelwright.functions.text import words
from panelwright.operators.identity import with_component_id
from panelwright.session import checkpoint_reliably
from panelwright.settings import LinkSettings

# Two listings are compared only if they match on all of these keys.
_BLOCKING_KEYS = ("country_domicile", "currency", "isin_case", "period")
# Listings with the same name and start or end date are salted into this many buckets to limit skew.
_SALT_BUCKETS = 16
_PAIR_KEYS = ["from_listing_id", "to_listing_id"]


def score_name_links(
    listings: DataFrame,
    manual_pairs: Sequence[tuple[str, str]] = (),
    links: LinkSettings = LinkSettings(),
) -> DataFrame:
    """Link each listing to similarly named listings in the same country and currency that start soon after it ends.

    Rare words weigh more than common ones. Listings with different ISINs are never matched, and matches on the same
    ISIN have confidence 1. The confidence of a name-only link increases with similarity and decreases with the gap.
    Each instrument pair in ``manual_pairs`` links their first listings with confidence 1, regardless of name or date.
    """
    is_isin_match = "startswith(isin_case, '=')"
    gap_decay = f"(1 - gap_days / {2 * links.gap_days:d})"
    scored_links = _find_successor_candidates(listings, links).selectExpr(
        *_PAIR_KEYS,
        "similarity",
        "gap_days",
        f"IF({is_isin_match}, 'isin', 'name_interval') AS match_method",
        f"IF({is_isin_match}, 1, {links.best_name_confidence}D * similarity * {gap_decay}) AS confidence",
    )
    if not manual_pairs:
        return scored_links
    manual_links = _resolve_manual_links(listings, manual_pairs).selectExpr(
        "*", "'manual' AS match_method", "1D AS confidence"
    )
    all_links = scored_links.join(manual_links, _PAIR_KEYS, "left_anti").unionByName(
        manual_links, allowMissingColumns=True
    )
    return all_links.selectExpr(*tables.NAME_LINKS.columns)


def merge_linked_entities(
    listings: DataFrame,
    entities: DataFrame,
    scored_links: DataFrame,
    links: LinkSettings = LinkSettings(),
) -> DataFrame:
    """Set each entity's ``linked_entity_id`` to the earliest entity connected to it by high-confidence links.

    Name matches never merge different ISINs: if a connected component spans several, all its name links are ignored
    and its entities are flagged ``is_contested``. Manual links are explicit overrides and always apply.
    """
    trusted_links = scored_links.filter(f"confidence >= {links.trusted_confidence}D")
    for side in ("from", "to"):
        entity_lookup = entities.selectExpr(
            f"listing_id AS {side}_listing_id", f"entity_id AS {side}_id"
        )
        trusted_links = trusted_links.join(
            hint_sort_merge(entity_lookup), f"{side}_listing_id"
        )
    edges = checkpoint_reliably(
        trusted_links.filter("from_id <> to_id")
        .select("from_id", "to_id", "match_method")
        .distinct()
    )
    isins = aggregate(
        listings.join(hint_sort_merge(entities), "listing_id"),
        ["entity_id"],
        "max(isin) AS isin",
    )
    name_edges = edges.filter("match_method <> 'manual'").select("from_id", "to_id")
    components = with_component_id(isins, "entity_id", name_edges, "chain")
    isin_aggregates = {
        f"{func}_isin": (f"{func}(isin)", func) for func in ("min", "max")
    }
    flagged_entities = checkpoint_reliably(
        with_salted_aggregates(
            hint_sort_merge(components), ["chain"], isin_aggregates, "entity_id"
        ).selectExpr(
            "entity_id", "chain", "(min_isin < max_isin) IS TRUE AS is_contested"
        )
    )
    manual_edges = edges.filter("match_method = 'manual'").select("from_id", "to_id")
    accepted_edges = (
        flagged_entities.filter("NOT is_contested")
        .select("entity_id", "chain")
        .union(manual_edges)
    )
    merged = hint_sort_merge(
        with_component_id(
            flagged_entities, "entity_id", accepted_edges, "linked_entity_id"
        )
    )
    with_counts = with_salted_aggregate(
        merged,
        ["linked_entity_id"],
        "n_entities",
        "count(*)",
        "sum",
        spread_by="entity_id",
    )
    return with_counts.selectExpr(*tables.LINKED_ENTITIES.columns)


def _find_successor_candidates(listings: DataFrame, links: LinkSettings) -> DataFrame:
    """Compare distinct names within each block, filter the matches by date, then join back to the listings.

    ISIN compatibility and the period are encoded as join keys, so a name shared by many listings is compared once
    per block and only matching listing pairs are generated.
    """
    listing_attributes = listings.select(
        "listing_id",
        "start_date",
        "end_date",
        "isin",
        "name",
        "country_domicile",
        "currency",
    )
    name_sets = WeightedSets(listing_attributes, words("name"))
    eligible_listings = name_sets.records.dropna(
        subset=["country_domicile", "currency"]
    )

    def build_join_side(
        side: str, date_col: str, isin_cases: str, *day_offsets: int
    ) -> DataFrame:
        periods = ", ".join(
            f"floor((unix_date({date_col}) + {offset:d}) / {links.gap_days:d})"
            for offset in day_offsets
        )
        return eligible_listings.selectExpr(
            "*", f"explode({isin_cases}) AS isin_case"
        ).selectExpr(
            f"'{side}' AS side",
            *_BLOCKING_KEYS[:-1],
            f"explode(array_distinct(array({periods}))) AS period",
            "set_id",
            f"struct({date_col} AS day, pmod(xxhash64(listing_id), {_SALT_BUCKETS}) AS salt) AS moment",
            "listing_id",
        )

    left_isin_cases = (
        "IF(isin IS NULL, array('none before'), array('none after', concat('=', isin)))"
    )
    right_isin_cases = "array('none before', coalesce(concat('=', isin), 'none after'))"
    ends = build_join_side("left", "end_date", left_isin_cases, 1, links.gap_days)
    starts = build_join_side("right", "start_date", right_isin_cases, 0)
    # Each collected set is bounded by the number of days in two periods times the number of salt buckets.
    name_groups = checkpoint_reliably(
        aggregate(
            ends.union(starts),
            ["side", *_BLOCKING_KEYS, "set_id"],
            "collect_set(moment) AS moments",
        )
    )
    left, right = (name_groups.filter(f"side = '{side}'") for side in ("left", "right"))
    pairs = name_sets.join(left, right, _BLOCKING_KEYS, links.min_similarity)
    for side, side_groups in (("left", left), ("right", right)):
        salted_dates = side_groups.selectExpr(
            *_BLOCKING_KEYS, f"set_id AS {side}_set", f"moments AS {side}_moments"
        )
        pairs = pairs.join(
            hint_sort_merge(salted_dates), [*_BLOCKING_KEYS, f"{side}_set"]
        )
    starts_within_gap = f"filter(right_moments, later -> datediff(later.day, left_moment.day) BETWEEN 1 AND {links.gap_days:d})"
    pairs = pairs.selectExpr(
        "* EXCEPT (left_moments)", "explode(left_moments) AS left_moment"
    )
    pairs = pairs.selectExpr(
        "* EXCEPT (right_moments)", f"explode({starts_within_gap}) AS right_moment"
    )
    for side, side_listings, id_col in zip(
        ("left", "right"), (ends, starts), _PAIR_KEYS
    ):
        alias_exprs = (
            f"set_id AS {side}_set",
            f"moment AS {side}_moment",
            f"listing_id AS {id_col}",
        )
        side_listings = hint_sort_merge(
            side_listings.selectExpr(*_BLOCKING_KEYS, *alias_exprs)
        )
        pairs = pairs.join(
            side_listings, [*_BLOCKING_KEYS, f"{side}_set", f"{side}_moment"]
        )
    return pairs.selectExpr(
        "*", "datediff(right_moment.day, left_moment.day) AS gap_days"
    )


def _resolve_manual_links(
    listings: DataFrame, manual_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    pairs = create_literal_df(
        listings.sparkSession, manual_pairs, "from_id", "to_id"
    ).distinct()
    matched_listings = filter_isin(
        listings,
        "asset_id",
        dict.fromkeys(asset_id for pair in manual_pairs for asset_id in pair),
    )
    first_listings = aggregate(
        matched_listings, ["asset_id"], "min_by(listing_id, start_date) AS listing_id"
    )
    for side in ("from", "to"):
        pairs = pairs.join(
            first_listings.selectExpr(
                f"asset_id AS {side}_id", f"listing_id AS {side}_listing_id"
            ),
            f"{side}_id",
        )
    return pairs.select(*_PAIR_KEYS)
