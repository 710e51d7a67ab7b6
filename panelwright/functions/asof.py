"""As-of joins and point-in-time lookups that scale linearly with the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.frames import aggregate
from panelwright.functions.joins import broadcast_if_small

MAX_FORWARD_FILL_STEPS = 7


def asof_join(df: DataFrame, *history_dfs: DataFrame, key: str, on: str) -> DataFrame:
    """Join each row to the latest record for its key in each history, as of the date column ``on``.

    The inputs are unioned and the histories forward-filled per key, which takes a single shuffle. History
    records are carried forward whole, including nulls. Rows that predate a history get nulls. Use this when
    a key has at most a few rows per day; use :class:`AsOfLookup` for keys shared by many rows.
    """
    timeline_df = df.selectExpr("*", "true AS _is_row")
    for i, history_df in enumerate(history_dfs):
        value_cols = ", ".join(
            name for name in history_df.columns if name not in (key, on)
        )
        changes_df = history_df.selectExpr(
            key, on, f"struct({value_cols}) AS _change_{i}"
        )
        timeline_df = timeline_df.unionByName(changes_df, allowMissingColumns=True)
    window = f"OVER (PARTITION BY {key} ORDER BY {on}, _is_row NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    indices = range(len(history_dfs))
    filled_df = timeline_df.selectExpr(
        "*", *(f"last(_change_{i}, true) {window} AS _known_{i}" for i in indices)
    )
    return filled_df.filter("_is_row").selectExpr(
        *df.columns, *(f"_known_{i}.*" for i in indices)
    )


class AsOfLookup:
    """Look up the latest value on or before a date, for low-cardinality keys such as currencies or regions.

    Short validity intervals are forward-filled at each ``step`` and matched with an equi-join. The few longer
    ones use a range join. The lookup is therefore at most ``MAX_FORWARD_FILL_STEPS`` times the size of the series,
    regardless of date gaps, and broadcasting it avoids shuffling the large side, however skewed its keys are.
    """

    def __init__(
        self, series_df: DataFrame, key: str, date: str, value: str, step: str = "DAY"
    ) -> None:
        points_df = series_df.selectExpr(
            f"{key} AS _key", f"{date} AS _from", f"{value} AS _value"
        )
        intervals_df = points_df.selectExpr(
            "*", "lead(_from) OVER (PARTITION BY _key ORDER BY _from) - 1 AS _until"
        )
        is_short = (
            f"(_until < _from + INTERVAL {MAX_FORWARD_FILL_STEPS} {step}) IS TRUE"
        )
        dates_expr = f"explode(sequence(_from, _until, INTERVAL 1 {step})) AS _date"
        self.filled = broadcast_if_small(
            intervals_df.filter(is_short).selectExpr("_key", dates_expr, "_value"),
            MAX_FORWARD_FILL_STEPS,
        )
        self.lasting = broadcast_if_small(
            intervals_df.filter(f"NOT ({is_short})").selectExpr(
                "_key AS _held_key", "_from", "_until", "_value AS _held"
            )
        )

    def attach(self, df: DataFrame, key: str, date: str, output_col: str) -> DataFrame:
        """Add the as-of value as ``output_col``, or null if ``key`` has no value on or before ``date``."""
        range_condition = (
            f"{key} = _held_key AND {date} >= _from AND ({date} > _until) IS NOT TRUE"
        )
        return (
            df.join(self.filled, F.expr(f"{key} = _key AND {date} = _date"), "left")
            .join(self.lasting, F.expr(range_condition), "left")
            .selectExpr(*df.columns, f"coalesce(_value, _held) AS {output_col}")
        )


def expand_intervals_to_months(
    intervals_df: DataFrame, months_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Repeat each interval for every ``month`` of its key that starts from ``valid_from`` through ``valid_to``.

    A null ``valid_to`` means open-ended. Consecutive months are first collapsed into runs (gaps and islands), so
    an interval joins to one row per run rather than one per month, and the exploded result is not shuffled.
    """
    numbered_df = months_df.selectExpr(
        key,
        "month",
        f"add_months(month, -row_number() OVER (PARTITION BY {key} ORDER BY month)) AS _run",
    )
    runs_df = aggregate(
        numbered_df,
        [key, "_run"],
        "min(month) AS _run_first",
        "max(month) AS _run_last",
    )
    overlaps_df = intervals_df.join(runs_df, key).selectExpr(
        key,
        *columns,
        "greatest(last_day(valid_from - 1) + 1, _run_first) AS _first",
        "least(valid_to, _run_last) AS _last",
    )
    return overlaps_df.filter("_first <= _last").selectExpr(
        key, "explode(sequence(_first, _last, INTERVAL 1 MONTH)) AS month", *columns
    )
