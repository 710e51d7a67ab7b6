"""Data quality scores from 0 to 1 for each instrument's price history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from panelwright.functions.frames import aggregate
from panelwright.operators.calendars import summarise_calendars
from panelwright.operators.cleaning import FLAG_COUNTS

# Weight of each dimension in the total score.
WEIGHTS = {
    "completeness": 0.30,
    "consistency": 0.25,
    "timeliness": 0.15,
    "accuracy": 0.20,
    "depth": 0.10,
}
# Scores keyed by the maximum age of the latest bar in days, and by the minimum history length in years.
TIMELINESS_BY_DAYS = {5: 1.0, 30: 0.8, 90: 0.6, 365: 0.3}
DEPTH_BY_YEARS = {20: 1.0, 10: 0.8, 5: 0.6, 2: 0.4, 1: 0.2}
MIN_SCORE = 0.1
SENTINEL_PENALTY = 10
TRADING_DAYS_PER_YEAR = 252


def compute_history_stats(cleaned_bars: DataFrame) -> DataFrame:
    """Compute the date range, bar count and flagged bar counts for each instrument."""
    return aggregate(
        cleaned_bars,
        ["asset_id", "exchange_code"],
        "min(date) AS first_date",
        "max(date) AS last_date",
        "count(*) AS n_obs",
        f"{FLAG_COUNTS['extreme']} AS n_extreme",
        f"{FLAG_COUNTS['sentinel']} AS n_sentinel",
    )


def quality_scores(
    history_stats: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Return six rows per instrument from :func:`compute_history_stats`: five dimensions and their weighted total.

    Completeness is measured against the exchange's full trading calendar, so recently listed instruments
    score low. :func:`panelwright.operators.gates.coverage_gates` uses each instrument's own date range instead.
    """
    trading_day_counts = summarise_calendars(calendar).selectExpr(
        "exchange_code", "trading_days"
    )
    years_expr = "datediff(last_date, first_date) / 365.25D"
    as_of_expr = f"DATE '{as_of}'"
    scores = history_stats.join(trading_day_counts, "exchange_code", "left").selectExpr(
        "asset_id",
        f"""least(1, CASE WHEN coalesce(trading_days, 0) = 0
                          THEN n_obs / ({TRADING_DAYS_PER_YEAR} * greatest({years_expr}, 0.1D))
                          WHEN first_date < {as_of_expr} THEN n_obs / trading_days
                          ELSE 0 END) AS completeness""",
        "IF(n_obs > 1, 1 - n_extreme / (n_obs - 1), 0) AS consistency",
        f"{_threshold_score_expr(f'datediff({as_of_expr}, last_date) <=', TIMELINESS_BY_DAYS)} AS timeliness",
        f"greatest(1 - {SENTINEL_PENALTY} * n_sentinel / n_obs, 0) AS accuracy",
        f"{_threshold_score_expr(f'{years_expr} >=', DEPTH_BY_YEARS)} AS depth",
        "concat('n_obs=', n_obs, ', extreme=', n_extreme, ', sentinel=', n_sentinel) AS detail",
    )
    total_expr = " + ".join(f"{weight}D * {name}" for name, weight in WEIGHTS.items())
    stack_args = ", ".join(f"'{name}', {name}" for name in WEIGHTS)
    unpivoted = scores.selectExpr(
        "*",
        f"stack({len(WEIGHTS) + 1}, {stack_args}, 'total', {total_expr}) AS (dimension, score)",
    )
    return unpivoted.selectExpr(
        "asset_id", "dimension", "round(score, 4) AS score", "detail"
    )


def summarise_quality_scores(scores: DataFrame) -> DataFrame:
    """Compute summary statistics per dimension.

    Scores are rounded to four decimals, so exact percentiles need at most 10,001 counters regardless of
    the number of instruments.
    """
    return aggregate(
        scores,
        ["dimension"],
        "count(*) AS n_assets",
        "avg(score) AS mean_score",
        "percentile(score, 0.5) AS median_score",
        "min(score) AS min_score",
        "max(score) AS max_score",
        "percentile(score, 0.1) AS p10_score",
    )


def _threshold_score_expr(
    comparison: str, score_by_threshold: Mapping[int, float]
) -> str:
    when_clauses = " ".join(
        f"WHEN {comparison} {threshold} THEN {score}D"
        for threshold, score in score_by_threshold.items()
    )
    return f"CASE {when_clauses} ELSE {MIN_SCORE}D END"
