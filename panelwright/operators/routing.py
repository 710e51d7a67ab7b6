"""USD cross rates for currencies without a direct USD quote, using shortest paths in each day's quote graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate, union_all
from panelwright.functions.joins import CountedCheckpoint
from panelwright.functions.numeric import finite_or_null
from panelwright.session import checkpoint_reliably

_DAY_CURRENCY = ["date", "currency"]


def build_conversion_edges(rates: DataFrame) -> DataFrame:
    """Build daily edges from ``currency`` to ``next`` with rate ``worth``, preferring direct to inverted quotes."""
    bidirectional_edges = rates.filter("base_currency <> quote_currency").selectExpr(
        "date",
        """stack(2, base_currency, quote_currency, rate, false, quote_currency, base_currency, 1 / rate, true)
            AS (currency, next, worth, is_inverted)""",
    )
    return aggregate(
        bidirectional_edges,
        [*_DAY_CURRENCY, "next"],
        "min_by(worth, is_inverted) AS worth",
    )


def compute_routed_usd_rates(rates: DataFrame) -> DataFrame:
    """Compute each quoted currency's daily ``route`` to USD and its ``usd_rate``. Both are null if no path exists.

    The route with the fewest hops is selected, with ties broken by currency code. Rates are not forward-filled.

    A single breadth-first search from USD covers all dates at once and keeps one route per currency to avoid
    path explosion. Edges are bidirectional, so a neighbour of the frontier is unvisited unless it appears in
    the last two layers, and the anti join does not need to check earlier ones.
    """
    edges = checkpoint_reliably(
        build_conversion_edges(rates).filter("currency <> 'USD'")
    )
    next_frontier = edges.filter("next = 'USD'").selectExpr(
        *_DAY_CURRENCY,
        "worth AS usd_rate",
        "1 AS n_steps",
        "concat(currency, '>USD') AS route",
    )
    layers = [next_frontier.limit(0)]
    while (frontier := CountedCheckpoint(next_frontier)).counts["rows"]:
        layers.append(frontier.rows)
        candidates = edges.join(
            frontier.rows.withColumnRenamed("currency", "next"), ["date", "next"]
        )
        extended_route_fields = "worth * usd_rate AS usd_rate, n_steps + 1 AS n_steps, concat(currency, '>', route) AS route"
        best_routes = aggregate(
            candidates,
            _DAY_CURRENCY,
            f"min_by(struct({extended_route_fields}), next) AS best",
        )
        next_frontier = best_routes.join(
            union_all(layers[-2:]), _DAY_CURRENCY, "left_anti"
        ).selectExpr(*_DAY_CURRENCY, "best.*")
    routed_rates = (
        edges.select(*_DAY_CURRENCY)
        .distinct()
        .join(union_all(layers), _DAY_CURRENCY, "left")
    )
    return routed_rates.selectExpr(
        *_DAY_CURRENCY, f"{finite_or_null('usd_rate')} AS usd_rate", "n_steps", "route"
    )


def as_usd_quotes(routed_rates: DataFrame) -> DataFrame:
    """Convert routed rates to the cleaned FX rate schema used for price and return conversion."""
    return routed_rates.filter("usd_rate > 0").selectExpr(
        "date",
        "currency AS base_currency",
        "'USD' AS quote_currency",
        "usd_rate AS rate",
    )
