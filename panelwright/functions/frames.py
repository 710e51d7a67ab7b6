"""DataFrame utility functions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def to_columns(*expressions: str | Column) -> list[Column]:
    return [
        F.expr(expression) if isinstance(expression, str) else expression
        for expression in expressions
    ]


def aggregate(
    df: DataFrame, group_by: Sequence[str], *agg_exprs: str | Column
) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with SQL expression strings, as ``selectExpr`` does for ``select``."""
    return df.groupBy(*to_columns(*group_by)).agg(*to_columns(*agg_exprs))


def create_single_row_df(spark: SparkSession, *columns: str) -> DataFrame:
    """Create a DataFrame of constants. It has one row unless a column is a generator such as ``explode``."""
    return spark.range(1, numPartitions=1).selectExpr(*columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a small DataFrame of string columns from in-memory rows."""
    schema = pa.schema([(name, pa.string()) for name in columns])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def as_metrics(summary: DataFrame, name: str = "metric") -> DataFrame:
    """Unpivot a row of counts into one row per metric, with its column name and its value ``n``."""
    stack_args = ", ".join(f"'{column}', {column}" for column in summary.columns)
    return summary.selectExpr(
        f"stack({len(summary.columns)}, {stack_args}) AS ({name}, n)"
    )


def filter_isin(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Filter to rows whose ``column`` is in ``values``, or return all rows if ``values`` is None."""
    if isinstance(values, str):
        raise TypeError(
            f"Pass a list of values for {column}, not the single text {values!r}."
        )
    return df if values is None else df.filter(F.col(column).isin(list(values)))


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Collect aggregate metrics during the next action on ``df``, without an extra pass over the data."""
    observation = Observation()
    return (
        df.observe(
            observation,
            *to_columns(*(f"{expr} AS `{name}`" for name, expr in metrics.items())),
        ),
        observation,
    )
