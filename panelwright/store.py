"""Versioned Parquet table storage used by all jobs."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any, Self, TypedDict, Unpack

from pyspark.sql import DataFrame, Row, SparkSession

from panelwright.files import HadoopDirectory
from panelwright.functions.frames import aggregate, union_all
from panelwright.functions.keyed import KeyedBatch, filter_new_records
from panelwright.functions.numeric import finite_or_null
from panelwright.functions.text import isin_expr
from panelwright.layout import (
    DataFolder,
    get_tombstone_paths,
    scan_folders,
    write_folder,
    write_tombstones,
)
from panelwright.session import (
    run_concurrently,
    new_checkpoint_path,
    checkpoint_reliably,
)
from panelwright.tables import ALL_TABLES, ASSETS, Table

ALL_EXCHANGES = "*"
# When a table exceeds this many folders, the smaller half of them are compacted into one.
MAX_FOLDERS = 24
# If superseded bars span more partitions of a bucketed table than this, write tombstones instead of rewriting them.
MAX_REWRITTEN_PARTITIONS = 64
# Rewrite a folder once its tombstoned bars exceed this fraction of its live rows, or its tombstone sets exceed MAX_FOLDERS.
MAX_SUPERSEDED_FRACTION = 0.25


class Extras(TypedDict, total=False):
    """Write options: ``keep`` lists extra columns to persist, and ``tally`` defines aggregates to compute on write."""

    keep: Sequence[str]
    tally: Mapping[str, str]


@dataclass(frozen=True)
class Written:
    """Result of a write: the rows read back from its files, its metrics, and its output folder if non-empty."""

    rows: DataFrame
    counts: dict[str, Any]
    folders: Sequence[DataFolder] = ()


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and, per exchange, the latest change ID and the lineage its builder recorded."""

    folders: list[DataFolder] = field(default_factory=list)
    changes: dict[str, str] = field(default_factory=dict)
    built_from: dict[str, str] = field(default_factory=dict)


class Store:
    """A single-writer store of Parquet tables under one root folder.

    Each write creates a new data folder, then commits a small version file listing the table's folders.
    A job that fails midway therefore leaves the table unchanged, and reads get snapshot isolation.

    Before its first write, a table resolves to the plain ``<root>/<name>.parquet`` if present, then to the seed's
    table, and is otherwise empty. The seed is another store or plain folder. It is read-only and its path is persisted.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None) -> None:
        self.spark = spark
        self.root = HadoopDirectory(spark, root)
        saved_seed = self.root.read_text("_seed") if self.root.exists("_seed") else None
        self._seed = (
            Store.open(spark, seed or saved_seed) if seed or saved_seed else None
        )
        if seed and self._seed.root.location != saved_seed:
            if saved_seed or self._seed.root.location == self.root.location:
                raise ValueError(f"{root} cannot take {seed} as its seed.")
            self.root.publish_text("_seed", self._seed.root.location)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open an existing store or plain folder of tables, raising if it does not exist."""
        store = cls(spark, root)
        if not store.root.exists():
            raise FileNotFoundError(f"There is no folder {root}.")
        return store

    @classmethod
    def branch(cls, spark: SparkSession, seed: str | None = None) -> Self:
        """Create a store in the session's shared folder, starting from the tables in ``seed`` if given."""
        return cls(spark, new_checkpoint_path(spark, "store"), seed)

    def version(self, table: Table) -> Version:
        if number := self.root.latest(partial(_version_file_path, table)):
            metadata = json.loads(
                self.root.read_text(_version_file_path(table, number))
            )
            return Version(
                **metadata
                | {"folders": [DataFolder(**folder) for folder in metadata["folders"]]}
            )
        if self.root.exists(f"{table.name}.parquet"):
            return Version([DataFolder(self.root.path(f"{table.name}.parquet"))])
        return self._seed.version(table) if self._seed else Version()

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written or seeded."""
        return self.version(table) != Version()

    def folders_in_use(self, table: Table) -> list[str]:
        """Return the current version's data and tombstone paths. The table's other data folders may be expired."""
        folders = self.version(table).folders
        return [*(folder.path for folder in folders), *get_tombstone_paths(folders)]

    def read(self, table: Table, *extra_columns: str) -> DataFrame:
        """Read the current version, converting NaN and infinity to null. Request ``month`` for partition pruning."""
        columns = (
            f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
            for name, dtype in table.types.items()
        )
        return self._scan(table, self.version(table).folders).selectExpr(
            *columns, *extra_columns
        )

    def append(
        self, table: Table, rows: DataFrame, **options: Unpack[Extras]
    ) -> Written:
        """Append rows without deduplicating. As in every write, table columns missing from ``rows`` become null."""
        folders = self.version(table).folders
        result = self._write(table, rows, folders, **options)
        if result.folders or not self.has(table):
            self._publish(
                table,
                [*folders, *result.folders],
                self._exchanges_of(table, result.rows),
            )
        return result

    def insert_new(
        self, table: Table, rows: DataFrame, **options: Unpack[Extras]
    ) -> Written:
        """Insert rows whose key is not yet stored, leaving existing rows unchanged. ``rows`` must have unique keys."""
        if folders := self.version(table).folders:
            rows = filter_new_records(rows, self._scan(table, folders), table.key)
        return self.append(table, rows, **options)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        exchanges: Sequence[str] | None = None,
        **options: Unpack[Extras],
    ) -> Written:
        """Overwrite the given exchanges, or the whole table, with ``rows``. No other rows are rewritten."""
        retained_folders = (
            []
            if exchanges is None
            else self._without_parts(table, {"exchange_code": list(exchanges)})
        )
        result = self._write(table, rows, retained_folders, **options)
        cleared_lineage = dict.fromkeys(
            [ALL_EXCHANGES] if exchanges is None else exchanges, ""
        )
        self._publish(
            table, [*retained_folders, *result.folders], exchanges, cleared_lineage
        )
        return result

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        keys: DataFrame | KeyedBatch | None = None,
        **options: Unpack[Extras],
    ) -> Written:
        """Upsert ``rows``, replacing stored rows that share their keys, or that match ``keys`` if given.

        Only the logical partitions (``parts``) with matching rows are rewritten, and only from folders that contain a
        match. With no matches, this is a plain append.

        If matches span many partitions of a bucketed table, their keys are written as tombstones and filtered on read.
        """
        result = self._write(table, rows, self.version(table).folders, **options)
        self._displace(
            table,
            result.rows.select(*table.key) if keys is None else keys,
            table.key,
            result,
        )
        return result

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete rows that match a row of ``keys`` on all of its columns."""
        self._displace(table, keys, keys.columns, Written(keys.limit(0), {}))

    def compact(self, table: Table) -> Written:
        """Compact the table into one folder. Bucketed tables are rebucketed to suit the session and table size."""
        result = self._rewrite(
            table, self._scan(table, self.version(table).folders), []
        )
        self._publish(table, result.folders, [])
        return result

    def vouch(self, table: Table, lineage: Mapping[str, str]) -> None:
        """Record the table's input lineage per exchange."""
        self._publish(table, self.version(table).folders, [], lineage)

    def _scan(self, table: Table, folders: Sequence[DataFolder]) -> DataFrame:
        return scan_folders(self.spark, table, folders)

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        existing_folders: Sequence[DataFolder],
        **options: Unpack[Extras],
    ) -> Written:
        path = self.root.path(f"{table.name}/{uuid.uuid4().hex}")
        num_buckets = existing_folders[0].buckets if existing_folders else 0
        folder, counts = write_folder(
            rows,
            table,
            path,
            num_buckets,
            options.get("keep", ()),
            options.get("tally", {}),
        )
        written_df = self._scan(table, [folder]).selectExpr(
            *table.columns, *folder.kept
        )
        return Written(written_df, counts, [folder] if folder.rows else [])

    def _rewrite(
        self, table: Table, stored_df: DataFrame, existing_folders: Sequence[DataFolder]
    ) -> Written:
        return self._write(
            table,
            stored_df,
            existing_folders,
            keep=stored_df.drop(*table.types, "month", "folder_id").columns,
        )

    def _displace(
        self,
        table: Table,
        keys: DataFrame | KeyedBatch,
        key_columns: Sequence[str],
        result: Written,
    ) -> None:
        folders, changed_dfs, match_counts = (
            self.version(table).folders,
            [result.rows],
            [],
        )
        if folders:
            batch = (
                keys
                if isinstance(keys, KeyedBatch)
                else KeyedBatch(keys.select(*key_columns), key_columns)
            )
            stored_df = self._scan(table, folders)
            superseded_df = batch.narrow(stored_df)
            if can_tombstone := all(folder.buckets for folder in folders):
                superseded_df = checkpoint_reliably(
                    superseded_df.select(
                        "folder_id", *table.key, *set(table.parts) & set(table.types)
                    )
                )
            match_counts = aggregate(
                superseded_df, [*table.parts, "folder_id"], "count(*) AS n"
            ).collect()
        if (
            match_counts
            and can_tombstone
            and len({row[: len(table.parts)] for row in match_counts})
            > MAX_REWRITTEN_PARTITIONS
        ):
            folders, changed_dfs = self._hide(
                table, folders, superseded_df, match_counts
            ), [*changed_dfs, batch.rows]
        elif match_counts:
            partitions = {
                expr: list(set(values))
                for expr, values in zip(table.parts, zip(*match_counts))
            }
            folder_predicate = isin_expr(
                "folder_id", sorted({row.folder_id for row in match_counts})
            )
            retained_df = batch.without(
                stored_df.filter(folder_predicate).filter(
                    _build_partition_predicate(partitions)
                )
            )
            tasks = (
                partial(self._without_parts, table, partitions, folder_predicate),
                lambda: self._rewrite(table, retained_df, folders).folders,
            )
            retained_folders, rewritten_folders = run_concurrently(
                self.spark, dict(enumerate(tasks))
            ).values()
            folders, changed_dfs = [*retained_folders, *rewritten_folders], [
                *changed_dfs,
                batch.rows,
            ]
        if match_counts or result.folders or not self.has(table):
            self._publish(
                table,
                [*folders, *result.folders],
                self._exchanges_of(table, *changed_dfs),
            )

    def _hide(
        self,
        table: Table,
        folders: list[DataFolder],
        superseded_df: DataFrame,
        match_counts: Sequence[Row],
    ) -> list[DataFolder]:
        """Tombstone the superseded bars and return the updated folders, rewriting those with too many tombstones."""
        path = self.root.path(f"{table.name}/{uuid.uuid4().hex}")
        deleted_counts = Counter()
        write_tombstones(superseded_df, path)
        for row in match_counts:
            deleted_counts[row.folder_id] += row.n
        to_keep, to_compact = [], []
        for folder in folders:
            if num_deleted := deleted_counts[folder.id]:
                folder = replace(
                    folder,
                    rows=folder.rows - num_deleted,
                    hidden=folder.hidden | {path: num_deleted},
                )
            needs_compaction = (
                sum(folder.hidden.values()) > MAX_SUPERSEDED_FRACTION * folder.rows
                or len(folder.hidden) > MAX_FOLDERS
            )
            (to_compact if needs_compaction else to_keep).append(folder)
        return (
            [
                *to_keep,
                *self._rewrite(table, self._scan(table, to_compact), folders).folders,
            ]
            if to_compact
            else to_keep
        )

    def _without_parts(
        self,
        table: Table,
        partitions: Mapping[str, list],
        folder_predicate: str = "true",
    ) -> list[DataFolder]:
        """Return the non-empty folders after marking the finest-grained ``partitions`` as replaced in matching folders."""
        if not partitions:
            return []
        folders_by_id = {folder.id: folder for folder in self.version(table).folders}
        finest_expr = list(partitions)[-1]
        replaced_df = (
            self._scan(table, list(folders_by_id.values()))
            .filter(folder_predicate)
            .filter(_build_partition_predicate(partitions))
        )
        for folder_id, num_replaced in (
            replaced_df.groupBy("folder_id").count().collect()
        ):
            old_folder = folders_by_id[folder_id]
            replaced = old_folder.replaced | {
                finest_expr: list(
                    {
                        *old_folder.replaced.get(finest_expr, ()),
                        *partitions[finest_expr],
                    }
                )
            }
            folders_by_id[folder_id] = replace(
                old_folder,
                rows=None if old_folder.is_plain else old_folder.rows - num_replaced,
                replaced=replaced,
            )
        return [folder for folder in folders_by_id.values() if folder.rows != 0]

    def _exchanges_of(self, table: Table, *changed_dfs: DataFrame) -> list[str] | None:
        """Return the changed instruments' exchanges if a stored table was built from this one. None means all."""
        if not (
            table.by_exchange
            and any(self.version(t).built_from for t in ALL_TABLES if table in t.inputs)
        ):
            return None
        asset_ids_df = union_all(df.select("asset_id") for df in changed_dfs).distinct()
        exchange_codes_df = (
            self.read(ASSETS)
            .join(asset_ids_df, "asset_id", "left_semi")
            .select("exchange_code")
            .distinct()
        )
        return [code for (code,) in exchange_codes_df.collect()]

    def _publish(
        self,
        table: Table,
        folders: Sequence[DataFolder],
        changed_exchanges: Sequence[str] | None,
        lineage: Mapping[str, str] | None = None,
    ) -> None:
        """Commit ``folders`` as the table's next version. Fails if another writer commits first."""
        number = self.root.latest(partial(_version_file_path, table))
        previous_version = self.version(table)
        if len(folders) > MAX_FOLDERS:
            by_size = sorted(folders, key=lambda folder: -(folder.rows or math.inf))
            large_folders = by_size[: MAX_FOLDERS // 2]
            small_folders = by_size[MAX_FOLDERS // 2 :]
            folders = [
                *large_folders,
                *self._rewrite(
                    table, self._scan(table, small_folders), large_folders
                ).folders,
            ]
        change_ids = dict.fromkeys(
            [ALL_EXCHANGES] if changed_exchanges is None else changed_exchanges,
            uuid.uuid4().hex,
        )
        version = Version(
            list(folders),
            _merge_by_exchange(previous_version.changes, change_ids),
            _merge_by_exchange(previous_version.built_from, lineage),
        )
        self.root.publish_text(
            _version_file_path(table, number + 1), json.dumps(asdict(version), indent=1)
        )


def _version_file_path(table: Table, number: int) -> str:
    return f"{table.name}/_versions/{number:08d}.json"


def _build_partition_predicate(partitions: Mapping[str, list]) -> str:
    return (
        " AND ".join(isin_expr(expr, values) for expr, values in partitions.items())
        or "true"
    )


def _merge_by_exchange(
    existing: dict[str, str], updates: Mapping[str, str] | None
) -> dict[str, str]:
    return (
        dict(updates)
        if updates and ALL_EXCHANGES in updates
        else existing | dict(updates or {})
    )
