"""Entity resolution: assign permanent IDs to listings, securities (entities) and companies.

Tickers are not stable identifiers, because firms change them and exchanges reassign them after a delisting.
ISINs and names can be heavily skewed, so no step compares the listings in such a group pairwise or collects
them in one task. Linking each listing to a single partner yields the same connected components.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright import tables
from panelwright.conventions import (
    ALL_ROWS_FRAME,
    ASSET_DATE_WINDOW,
    PRECEDING_ROWS_FRAME,
)
from panelwright.functions.asof import asof_join
from panelwright.functions.daymask import (
    build_day_masks,
    mask_before_day,
    mask_to_days,
    first_day_in_mask,
    last_day_in_mask,
)
from panelwright.functions.frames import (
    aggregate,
    as_metrics,
    create_literal_df,
    union_all,
    filter_isin,
)
from panelwright.functions.graph import connected_components
from panelwright.functions.joins import (
    CountedCheckpoint,
    hint_shuffle_hash,
    hint_sort_merge,
    spread,
    salted_left_join,
    with_salted_aggregate,
)
from panelwright.functions.numeric import median_of_sorted
from panelwright.functions.ranking import with_group_rank
from panelwright.functions.text import words
from panelwright.operators.currency import UsdConverter, with_usd_prices
from panelwright.operators.universe import with_exchange
from panelwright.session import checkpoint_reliably
from panelwright.settings import IdentityCase

GAP_DAYS = 90
ISIN_CONFIDENCE = 1.0
NAME_CONFIDENCE = 0.6
# Expected resolution result for each kind of anchor case.
CASE_RULES = {
    "ticker_reuse": "n_entities >= 2",
    "ticker_change": "n_entities = 1",
    "share_classes": "n_entities = n_instruments AND n_companies = 1",
    "cross_listing": "n_entities = 1",
}

_ATTRIBUTES = ("isin", "name", "country_domicile", "currency")
_METHOD = "IF(isin IS NULL, 'name_interval', 'isin')"
_CONFIDENCE = f"IF(isin IS NULL, {NAME_CONFIDENCE}D, {ISIN_CONFIDENCE}D)"
_LISTING_ID = "concat(asset_id, '@', start_date)"


def build_listing_intervals(
    bars: DataFrame, assets: DataFrame, history: DataFrame, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Split each known instrument's valid bars into listings at long gaps and at ISIN or currency changes.

    The first steps process only dates. Names and identifiers are joined later, to the few candidate start rows.
    """
    attributes_expr = f"struct({', '.join(_ATTRIBUTES)})"
    versions = history.selectExpr(
        "asset_id", "valid_from", f"{attributes_expr} AS then_known"
    ).distinct()
    changes = versions.selectExpr("asset_id", "valid_from AS date", "valid_from")
    segments = asof_join(
        _aggregate_contiguous_segments(bars, changes, gap_days),
        changes,
        key="asset_id",
        on="date",
    )
    segments = segments.selectExpr(
        "*",
        f"lag(last_date) OVER ({ASSET_DATE_WINDOW}) AS previous_date",
        f"lag(valid_from) OVER ({ASSET_DATE_WINDOW}) AS previous_version",
        f"coalesce(sum(n_bars) OVER ({ASSET_DATE_WINDOW} {PRECEDING_ROWS_FRAME}), 0) AS bars_before",
        f"sum(n_bars) OVER ({ASSET_DATE_WINDOW} {ALL_ROWS_FRAME}) AS all_bars",
        f"max(last_date) OVER ({ASSET_DATE_WINDOW} {ALL_ROWS_FRAME}) AS final_date",
    )
    is_after_gap = (
        f"previous_date IS NULL OR datediff(date, previous_date) > {gap_days:d}"
    )
    instruments = assets.selectExpr(
        "asset_id", "exchange_code", "ticker", f"{attributes_expr} AS now_known"
    )
    candidates = (
        segments.filter(
            f"{is_after_gap} OR valid_from IS DISTINCT FROM previous_version"
        )
        .join(hint_shuffle_hash(instruments), "asset_id")
        .join(hint_shuffle_hash(versions), ["asset_id", "valid_from"], "left")
        .selectExpr(
            "*",
            *(
                f"nullif(coalesce(then_known, now_known).{name}, '') AS {name}"
                for name in _ATTRIBUTES
            ),
        )
    )
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER ({ASSET_DATE_WINDOW})"
        for name in ("isin", "currency")
    )
    starts = candidates.selectExpr(
        "*", f"{is_after_gap} OR {has_changed} AS starts"
    ).filter("starts")
    return starts.selectExpr(
        "* EXCEPT (n_bars)",
        "date AS start_date",
        f"{_LISTING_ID} AS listing_id",
        f"coalesce(lead(previous_date) OVER ({ASSET_DATE_WINDOW}), final_date) AS end_date",
        f"coalesce(lead(bars_before) OVER ({ASSET_DATE_WINDOW}), all_bars) - bars_before AS n_bars",
    ).selectExpr(*tables.LISTINGS.columns)


def _aggregate_contiguous_segments(
    bars: DataFrame, changes: DataFrame, gap_days: int
) -> DataFrame:
    """Aggregate bars into segments, from ``date`` through ``last_date``, that never cross a listing boundary.

    A segment is a month, split on the dates when the instrument's attributes changed. If a gap could fit
    within a month, each day is its own segment.
    """
    change_masks = build_day_masks(changes, ["asset_id"]).withColumnRenamed(
        "days", "changed"
    )
    months = build_day_masks(bars, ["asset_id"]).join(
        hint_shuffle_hash(change_masks), ["asset_id", "month"], "left"
    )
    if gap_days < 30:
        months = months.selectExpr("* EXCEPT (changed)", "days AS changed")
    boundaries = f"concat(array(0), {mask_to_days('changed')}, array(32))"
    months = months.selectExpr("*", f"IF(changed IS NULL, NULL, {boundaries}) AS cuts")
    segment_mask = f"{mask_before_day('days', 'cut')} - {mask_before_day('days', 'get(cuts, n - 1)')}"
    masks = f"coalesce(transform(cuts, (cut, n) -> {segment_mask}), array(days))"
    segments = months.selectExpr("asset_id", "month", f"explode({masks}) AS part")
    return segments.filter("part > 0").selectExpr(
        "asset_id",
        f"month + ({first_day_in_mask('part')} - 1) AS date",
        f"month + ({last_day_in_mask('part')} - 1) AS last_date",
        "bit_count(part) AS n_bars",
    )


def match_listings(listings: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Match related listings, as input to :func:`resolve_entities` and :func:`build_entity_links`.

    The blocking key is the ISIN or, if it is missing, the name, domicile and currency. Within a block, listings
    at most ``gap_days`` apart are merged in start order into a ``spell``, identified by its earliest listing.
    The window runs over one row per start date, so its size is bounded by the number of calendar days.
    A ticker that relists with the same ISIN is also linked to its previous listing, regardless of the gap.
    """
    normalized_name = f"nullif(array_join({words('name')}, ''), '')"
    keyed_listings = listings.selectExpr(
        "listing_id",
        "asset_id",
        "isin",
        "start_date",
        "end_date",
        f"""CASE WHEN isin IS NOT NULL THEN array('isin', isin)
                 WHEN concat({normalized_name}, country_domicile, currency) IS NULL THEN array('alone', listing_id)
                 ELSE array('name', {normalized_name}, country_domicile, currency) END AS peers""",
    )
    group_keys = ["peers", "start_date"]
    start_groups = aggregate(
        keyed_listings,
        group_keys,
        "min(listing_id) AS first_id",
        "max(struct(end_date, listing_id)) AS longest",
    )
    block_window = "PARTITION BY peers ORDER BY start_date, first_id"
    start_groups = start_groups.selectExpr(
        "*", f"max(longest) OVER ({block_window} {PRECEDING_ROWS_FRAME}) AS furthest"
    ).selectExpr(
        "*",
        f"IF(datediff(start_date, furthest.end_date) <= {gap_days:d}, furthest.listing_id, NULL) AS reached_by",
    )
    start_groups = start_groups.selectExpr(
        *group_keys,
        "reached_by",
        "longest.listing_id AS longest_id",
        f"last(IF(reached_by IS NULL, first_id, NULL), true) OVER ({block_window} ROWS UNBOUNDED PRECEDING) AS spell",
    )
    ticker_window = "OVER (PARTITION BY asset_id, isin ORDER BY start_date)"
    return salted_left_join(
        hint_sort_merge(keyed_listings),
        start_groups,
        group_keys,
        spread_by="listing_id",
    ).selectExpr(
        "listing_id",
        "asset_id",
        "isin",
        "spell",
        "IF(listing_id = longest_id, reached_by, longest_id) AS near_partner",
        f"IF(isin IS NULL, NULL, lag(listing_id) {ticker_window}) AS earlier_self",
        f"IF(isin IS NULL, spell, first(spell) {ticker_window}) AS first_spell",
    )


def resolve_entities(matches: DataFrame) -> DataFrame:
    """Set each listing's ``entity_id`` to the ID of the earliest listing in its connected component."""
    edges = matches.selectExpr("spell", "first_spell")
    members = hint_sort_merge(with_component_id(matches, "spell", edges, "entity_id"))
    with_counts = with_salted_aggregate(
        members, ["entity_id"], "n_listings", "count(*)", "sum", spread_by="listing_id"
    )
    return with_counts.selectExpr(
        "listing_id",
        "asset_id",
        "entity_id",
        "n_listings",
        f"IF(n_listings > 1, {_METHOD}, NULL) AS match_method",
        f"IF(n_listings > 1, {_CONFIDENCE}, NULL) AS confidence",
    )


def build_entity_links(matches: DataFrame) -> DataFrame:
    """Build the direct links, at most two per listing, that connect all the listings of each entity."""
    partners = matches.selectExpr(
        "*", "explode(array_compact(array(near_partner, earlier_self))) AS partner"
    )
    return partners.selectExpr(
        "greatest(listing_id, partner) AS listing_id",
        "least(listing_id, partner) AS linked_listing_id",
        f"{_METHOD} AS match_method",
        f"{_CONFIDENCE} AS confidence",
    ).distinct()


def group_companies(listings: DataFrame, entities: DataFrame) -> DataFrame:
    """Group entities that share an ISIN issuer code, or an issuer name and either a domicile or a ticker."""
    issuer_word_count = (
        "int(array_position(array_append(name_words, 'CLASS'), 'CLASS')) - 1"
    )
    with_issuer = _with_entity(listings, entities).selectExpr(
        "*",
        f"{words('name')} AS name_words",
        f"nullif(array_join(slice(name_words, 1, {issuer_word_count}), ' '), '') AS issuer",
    )
    match_keys = with_issuer.selectExpr(
        "entity_id",
        """explode(array(array('isin', left(isin, 8)), array('home', issuer, country_domicile),
                         array('ticker', issuer, asset_id))) AS trait""",
    ).filter("forall(trait, part -> part IS NOT NULL)")
    earliest_entity_expr = f"min({_listing_sort_key_expr('entity_id')})"
    links = with_salted_aggregate(
        match_keys,
        ["trait"],
        "oldest",
        earliest_entity_expr,
        "min",
        spread_by="entity_id",
    )
    members = with_component_id(
        entities.filter("listing_id = entity_id").selectExpr("entity_id"),
        "entity_id",
        links.selectExpr(
            "entity_id", f"{_strip_date_prefix_expr('oldest')} AS partner"
        ),
        "company_id",
    )
    with_counts = with_salted_aggregate(
        members, ["company_id"], "n_entities", "count(*)", "sum", spread_by="entity_id"
    )
    return with_counts.selectExpr(*tables.COMPANIES.columns)


def primary_listings(
    listings: DataFrame,
    entities: DataFrame,
    bars: DataFrame,
    exchanges: DataFrame,
    converter: UsdConverter,
) -> DataFrame:
    """Rank each entity's listings: home market first, then by median dollar volume."""
    listing_bars = bars.join(
        hint_shuffle_hash(listings.selectExpr("asset_id", "start_date", "end_date")),
        "asset_id",
    )
    listing_bars = listing_bars.filter("date BETWEEN start_date AND end_date")
    # A listing has at most one bar per day, which bounds the size of the collected list.
    volumes = aggregate(
        with_usd_prices(listing_bars, converter),
        ["asset_id", "start_date"],
        "sort_array(collect_list(dollar_volume)) AS days",
    ).selectExpr(
        f"{_LISTING_ID} AS listing_id",
        f"{median_of_sorted('days', 'size(days)')} AS median_dollar_volume",
    )
    candidates = with_exchange(
        _with_entity(listings, entities), exchanges, "country_iso2"
    )
    candidates = candidates.join(volumes, "listing_id", "left").selectExpr(
        "listing_id",
        "entity_id",
        "n_listings",
        "(country_domicile = country_iso2) IS TRUE AS is_home",
        "median_dollar_volume",
    )
    order_by = [
        F.desc("is_home"),
        F.desc_nulls_last("median_dollar_volume"),
        "listing_id",
    ]
    return with_group_rank(
        checkpoint_reliably(candidates), ["entity_id"], order_by
    ).selectExpr(
        *candidates.columns, "int(rank) AS listing_rank", "rank = 1 AS is_primary"
    )


def entity_returns(
    listings: DataFrame,
    listing_ranks: DataFrame,
    returns: DataFrame,
    converter: UsdConverter,
) -> DataFrame:
    """Compute one daily return series per entity from its best-ranked active listing on each day.

    The return on a listing's first bar is computed in USD against the entity's previous row, so the series continues
    across ticker or currency changes and never uses prices from an unrelated security with the same ticker. These
    transition returns are computed from one row per primary interval to avoid shuffling the bars by entity.
    """
    intervals = checkpoint_reliably(
        _build_primary_intervals(
            checkpoint_reliably(listings.join(listing_ranks, "listing_id"))
        )
    )
    with_transitions = intervals.join(
        _compute_transition_returns(intervals, returns, converter),
        ["entity_id", "reign_start"],
        "left",
    )
    entity_return_expr = (
        "IF(date = start_date, handover, daily_return) AS entity_return"
    )
    return _filter_bars_to_intervals(
        returns, hint_shuffle_hash(with_transitions)
    ).selectExpr("entity_id", "date", "listing_id", entity_return_expr)


def select_primary_bars(bars: DataFrame, ranked_listings: DataFrame) -> DataFrame:
    """Return the bars of each entity's best-ranked active listing, with ``entity_id``, ``listing_id`` and ``reign_start``.

    ``ranked_listings`` holds the listings joined to the output of :func:`primary_listings`.
    """
    return _filter_bars_to_intervals(
        bars, hint_shuffle_hash(_build_primary_intervals(ranked_listings))
    ).drop("n_listings", "reign_end")


def build_identity_report(
    listings: DataFrame, entities: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return summary counts for entity resolution, followed by those from :func:`count_identity_violations`."""
    tickers = aggregate(
        entities, ["asset_id"], "min(entity_id) < max(entity_id) AS is_reused"
    )
    summaries = (
        entities.selectExpr(
            "count(*) AS listings",
            "count_if(listing_id = entity_id) AS entities",
            "count_if(listing_id = entity_id AND n_listings > 1) AS multi_listing_entities",
            "count_if(match_method = 'name_interval') AS name_linked_listings",
        ),
        companies.selectExpr("count_if(entity_id = company_id) AS companies"),
        tickers.selectExpr("count_if(is_reused) AS reuse_splits"),
    )
    return union_all(
        [*map(as_metrics, summaries), count_identity_violations(listings, entities)]
    )


def count_identity_violations(listings: DataFrame, entities: DataFrame) -> DataFrame:
    """Count entities with multiple ISINs and tickers that map to multiple entities on the same day."""
    entity_listings = _with_entity(listings, entities)
    isins = aggregate(
        entity_listings, ["entity_id"], "min(isin) < max(isin) AS is_spanning"
    )
    ticker_keys = ["exchange_code", "ticker"]
    starts = aggregate(
        entity_listings,
        [*ticker_keys, "start_date"],
        "max(struct(end_date, entity_id)) AS longest",
        "min(entity_id) < max(entity_id) AS is_shared",
    )
    max_prior_end = f"max(longest) OVER (PARTITION BY exchange_code, ticker ORDER BY start_date {PRECEDING_ROWS_FRAME})"
    conflicts = starts.selectExpr("*", f"{max_prior_end} AS furthest").filter(
        "is_shared OR (furthest.end_date >= start_date AND furthest.entity_id <> longest.entity_id)"
    )
    summaries = (
        isins.selectExpr("count_if(is_spanning) AS isin_spanning_entities"),
        conflicts.selectExpr(*ticker_keys)
        .distinct()
        .selectExpr("count(*) AS ticker_conflicts"),
    )
    return union_all(map(as_metrics, summaries))


def get_anchor_listings(
    listings: DataFrame,
    entities: DataFrame,
    companies: DataFrame,
    cases: Sequence[IdentityCase],
) -> DataFrame:
    """Return each anchor case's listings with their entity and company. Instruments without a listing get nulls."""
    names = [case.name or case.kind for case in cases]
    if len(set(names)) < len(names) or not all(
        case.kind in CASE_RULES and case.instruments for case in cases
    ):
        raise ValueError(
            f"Each case needs its own name, some instruments, and a kind among {', '.join(CASE_RULES)}."
        )
    rows = [
        (name, case.kind, asset_id)
        for name, case in zip(names, cases)
        for asset_id in set(case.instruments)
    ]
    anchors = create_literal_df(
        listings.sparkSession, rows, "anchor", "kind", "asset_id"
    )
    matched_listings = filter_isin(
        _with_entity(listings, entities),
        "asset_id",
        {asset_id for *_, asset_id in rows},
    )
    return anchors.join(
        matched_listings.join(companies, "entity_id"), "asset_id", "left"
    ).select(
        *anchors.columns,
        "listing_id",
        "start_date",
        "end_date",
        "isin",
        "name",
        "entity_id",
        "company_id",
    )


def check_anchor_cases(anchor_listings: DataFrame) -> DataFrame:
    """Validate each case from :func:`get_anchor_listings` against its rule. It fails if an instrument has no listing."""
    case_counts = aggregate(
        anchor_listings,
        ["anchor", "kind"],
        "count(listing_id) AS n_listings",
        "count(DISTINCT entity_id) AS n_entities",
        "count(DISTINCT company_id) AS n_companies",
        "count(DISTINCT asset_id) AS n_instruments",
        "count(*) = count(listing_id) AS is_complete",
    )
    rule_clauses = " ".join(
        f"WHEN '{kind}' THEN {rule}" for kind, rule in CASE_RULES.items()
    )
    passed_expr = f"is_complete AND CASE kind {rule_clauses} END AS passed"
    return case_counts.selectExpr(
        "anchor", "n_listings", "n_entities", "n_companies", passed_expr
    )


def _build_primary_intervals(ranked_listings: DataFrame) -> DataFrame:
    """Build the date intervals during which each listing is its entity's best-ranked active listing.

    The best listing can change only when one of the entity's listings starts or ends, so it is selected once per
    period between those dates, using partial aggregation. An entity has at most one period per calendar day.
    """
    primary_intervals = ranked_listings.filter("is_primary").selectExpr(
        "entity_id",
        "asset_id",
        "n_listings",
        "start_date",
        "start_date AS reign_start",
        "end_date AS reign_end",
    )
    candidates = ranked_listings.filter("n_listings > 1")
    rank_keys = ["entity_id", "listing_rank"]
    boundaries = candidates.selectExpr(
        "entity_id", "explode(array(start_date, end_date + 1)) AS cut"
    )
    periods = aggregate(
        boundaries, ["entity_id"], "sort_array(collect_set(cut)) AS cuts"
    ).selectExpr(
        "entity_id",
        "transform(cuts, (cut, n) -> struct(n AS turn, cut AS opens, get(cuts, n + 1) AS ends)) AS periods",
    )
    active_periods = salted_left_join(
        spread(candidates, "listing_id"), periods, ["entity_id"], spread_by="listing_id"
    ).selectExpr(
        *rank_keys,
        "inline(filter(periods, period -> period.opens >= start_date AND period.opens <= end_date))",
    )
    best_ranks = aggregate(
        active_periods,
        ["entity_id", "turn", "opens", "ends"],
        "min(listing_rank) AS listing_rank",
    )
    runs = best_ranks.filter("listing_rank > 1").selectExpr(
        "*",
        "turn - row_number() OVER (PARTITION BY entity_id, listing_rank ORDER BY turn) AS run",
    )
    fallback_intervals = aggregate(
        runs,
        [*rank_keys, "run"],
        "min(opens) AS reign_start",
        "max(ends) - 1 AS reign_end",
    )
    return primary_intervals.unionByName(
        fallback_intervals.join(ranked_listings, rank_keys).selectExpr(
            *primary_intervals.columns
        )
    )


def _filter_bars_to_intervals(bars: DataFrame, intervals: DataFrame) -> DataFrame:
    interval_bars = bars.join(intervals, "asset_id").filter(
        "date BETWEEN reign_start AND reign_end"
    )
    return interval_bars.selectExpr("*", f"{_LISTING_ID} AS listing_id")


def _compute_transition_returns(
    intervals: DataFrame, bars: DataFrame, converter: UsdConverter
) -> DataFrame:
    """Compute the USD return from the entity's previous bar to the first bar of each primary interval."""
    multi_listing = CountedCheckpoint(intervals.filter("n_listings > 1"))
    endpoints = aggregate(
        _filter_bars_to_intervals(
            bars.selectExpr("asset_id", "date", "close"),
            multi_listing.broadcast_if_few(multi_listing.rows),
        ),
        ["asset_id", "entity_id", "reign_start"],
        "min(date) AS first_date",
        "max(date) AS last_date",
        "min_by(close, date) AS first_close",
        "max_by(close, date) AS last_close",
    )
    previous_close_usd = (
        "lag(last_close * last_rate) OVER (PARTITION BY entity_id ORDER BY reign_start)"
    )
    return converter.with_instrument_rates(
        endpoints, first_rate="first_date", last_rate="last_date"
    ).selectExpr(
        "entity_id",
        "reign_start",
        f"try_divide(first_close * first_rate, {previous_close_usd}) - 1 AS handover",
    )


def _with_entity(listings: DataFrame, entities: DataFrame) -> DataFrame:
    return listings.join(
        entities.selectExpr("listing_id", "entity_id", "n_listings"), "listing_id"
    )


def with_component_id(
    df: DataFrame, id_col: str, links: DataFrame, output_col: str
) -> DataFrame:
    """Add the earliest listing ID in the connected component of ``id_col``, given the two-column edge list ``links``."""
    src_col, dst_col = links.columns
    edges = links.selectExpr(
        f"{_listing_sort_key_expr(src_col)} AS one",
        f"{_listing_sort_key_expr(dst_col)} AS other",
    )
    roots = connected_components(edges, "one", "other")
    roots = roots.selectExpr(
        f"{_strip_date_prefix_expr('node')} AS {id_col}",
        f"{_strip_date_prefix_expr('root')} AS root",
    )
    with_roots = df.join(hint_shuffle_hash(roots), id_col, "left")
    return with_roots.selectExpr(
        *df.columns, f"coalesce(root, {id_col}) AS {output_col}"
    )


def _listing_sort_key_expr(listing_id: str) -> str:
    """Prefix a listing ID with its trailing start date so that it sorts chronologically."""
    return f"concat(right({listing_id}, 10), {listing_id})"


def _strip_date_prefix_expr(sort_key: str) -> str:
    return f"substring({sort_key}, 11)"
