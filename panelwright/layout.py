"""Table storage layout. Each folder is a standard Parquet table that Spark partitions or buckets, lists and prunes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.conventions import MONTH_EXPR
from panelwright.functions.frames import aggregate, observe_metrics
from panelwright.functions.joins import hint_shuffle_hash
from panelwright.functions.tasks import choose_partition_count
from panelwright.functions.text import isin_expr, literal
from panelwright.session import get_shuffle_partitions
from panelwright.tables import Table

_TOMBSTONE_SCHEMA = "hidden_in string, hidden_asset string, hidden_dates array<date>"


@dataclass(frozen=True)
class DataFolder:
    """Metadata for a data folder, including its live row count (``rows``) and extra stored columns (``kept``).

    ``replaced`` lists the partitions, such as exchanges or months, that later writes supersede. A plain seed file
    has no row count and is neither partitioned nor bucketed. ``hidden`` maps each tombstone path to the number
    of bars that it deletes from this folder.
    """

    path: str
    rows: int | None = None
    buckets: int = 0
    kept: dict[str, str] = field(default_factory=dict)
    replaced: dict[str, list[str | None]] = field(default_factory=dict)
    hidden: dict[str, int] = field(default_factory=dict)

    @property
    def is_plain(self) -> bool:
        return self.rows is None

    @property
    def id(self) -> str:
        return basename(self.path)

    @property
    def is_replaced(self) -> str:
        return (
            " OR ".join(
                isin_expr(expr, values) for expr, values in self.replaced.items()
            )
            or "false"
        )


def scan_folders(
    spark: SparkSession, table: Table, folders: Sequence[DataFolder]
) -> DataFrame:
    """Read the live rows with their ``folder_id`` and, for month-partitioned tables, their ``month``."""
    if not folders:
        return (
            spark.range(0)
            .selectExpr(
                *conform_to_schema(table, []),
                "'' AS folder_id",
                *[MONTH_EXPR] * table.by_month,
            )
            .limit(0)
        )
    scans = [_scan(spark, table, folder) for folder in folders if not folder.buckets]
    for parent, num_buckets in dict.fromkeys(
        (dirname(folder.path), folder.buckets) for folder in folders if folder.buckets
    ):
        siblings = [
            folder
            for folder in folders
            if (dirname(folder.path), folder.buckets) == (parent, num_buckets)
        ]
        scans.append(
            _apply_tombstones(
                _scan_buckets(spark, table, siblings), get_tombstone_paths(siblings)
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


def write_tombstones(bars: DataFrame, path: str) -> None:
    """Write tombstones for scanned bars by folder and instrument. The calendar bounds the size of each date array."""
    group_keys = ["folder_id AS hidden_in", "asset_id AS hidden_asset"]
    aggregate(bars, group_keys, "collect_set(date) AS hidden_dates").write.parquet(path)


def get_tombstone_paths(folders: Sequence[DataFolder]) -> list[str]:
    return list(dict.fromkeys(path for folder in folders for path in folder.hidden))


def write_folder(
    df: DataFrame,
    table: Table,
    path: str,
    num_buckets: int,
    extra_cols: Sequence[str],
    metric_exprs: Mapping[str, str],
) -> tuple[DataFolder, dict]:
    """Write a new folder and collect ``metric_exprs``. Files are sorted by key to allow data skipping by instrument.

    Month-partitioned tables are range-partitioned by month hash and instrument, so a dense month is written by many
    tasks and a sparse one is a single file. Bucketed tables have one file per bucket, and the bucket count scales
    with their initial size.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df.sparkSession)
    df = df.selectExpr(*conform_to_schema(table, df.columns), *extra_cols)
    extra_types = dict(df.dtypes[len(table.types) :])
    partition_cols = ["month"] if table.by_month else []
    num_buckets = (num_buckets or choose_partition_count(df)) if table.bucketed else 0
    if partition_cols:
        # Hash the month: in date order, the many sparse months of late-arriving bars would all go to the first task.
        df = df.selectExpr("*", MONTH_EXPR).repartitionByRange(
            num_partitions, F.xxhash64("month"), "asset_id"
        )
    if num_buckets:
        df = df.repartition(num_buckets, "asset_id").selectExpr(
            "*", f"'{basename(path)}' AS folder_id"
        )
    df, observation = observe_metrics(df, {"rows": "count(*)", **metric_exprs})
    if num_buckets:
        with _temporary_catalog_table(spark, table) as name:
            df.write.bucketBy(num_buckets, "asset_id").sortBy(*table.key).saveAsTable(
                name, "parquet", path=path
            )
    else:
        sort_cols = [*partition_cols, *table.key]
        (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.parquet(
            path, partitionBy=partition_cols
        )
    metrics = dict(observation.get)
    return DataFolder(path, metrics["rows"], num_buckets, extra_types), metrics


def conform_to_schema(table: Table, input_cols: Sequence[str]) -> list[str]:
    """Build expressions that cast the table's columns to their declared types, filling missing columns with null."""
    return [
        f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in table.types.items()
    ]


def _scan(spark: SparkSession, table: Table, folder: DataFolder) -> DataFrame:
    is_partitioned = table.by_month and not folder.is_plain
    types = table.types | folder.kept | ({"month": "date"} if is_partitioned else {})
    derived_cols = [
        f"'{folder.id}' AS folder_id",
        *[MONTH_EXPR] * (table.by_month and folder.is_plain),
    ]
    df = (
        spark.read.schema(_to_schema_ddl(types))
        .parquet(folder.path)
        .selectExpr("*", *derived_cols)
    )
    return df.filter(f"({folder.is_replaced}) IS NOT TRUE") if folder.replaced else df


def _scan_buckets(
    spark: SparkSession, table: Table, folders: Sequence[DataFolder]
) -> DataFrame:
    """Read sibling folders in a single bucketed scan, where each task reads one bucket across all folders."""
    types = reduce(
        or_, (folder.kept for folder in folders), table.types | {"folder_id": "string"}
    )
    location = literal(
        f"{dirname(folders[0].path)}/{{{','.join(folder.id for folder in folders)}}}"
    )
    bucket_spec = f"CLUSTERED BY (asset_id) SORTED BY ({', '.join(table.key)}) INTO {folders[0].buckets:d} BUCKETS"
    with _temporary_catalog_table(spark, table) as name:
        spark.sql(
            f"CREATE TABLE {name} ({_to_schema_ddl(types)}) USING parquet {bucket_spec} LOCATION {location}"
        )
        df = spark.table(name)
    live_filters = (
        f"(folder_id = '{folder.id}' AND ({folder.is_replaced})) IS NOT TRUE"
        for folder in folders
        if folder.replaced
    )
    # A union with a bucketed seed only aligns buckets under row-based execution, which any filter forces.
    return df.filter(" AND ".join(["asset_id IS NOT NULL", *live_filters]))


def _apply_tombstones(bars: DataFrame, tombstone_paths: Sequence[str]) -> DataFrame:
    if not tombstone_paths:
        return bars
    tombstones = bars.sparkSession.read.schema(_TOMBSTONE_SCHEMA).parquet(
        *tombstone_paths
    )
    # The instrument is the only equi-join key, so the tombstones are shuffled to match the buckets and the bars are not.
    is_deleted = "asset_id = hidden_asset AND array_contains(hidden_dates, IF(folder_id = hidden_in, date, NULL))"
    return bars.join(hint_shuffle_hash(tombstones), F.expr(is_deleted), "left_anti")


def _to_schema_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


@contextmanager
def _temporary_catalog_table(spark: SparkSession, table: Table) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it deletes no files.
    """
    name = f"{table.name}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
