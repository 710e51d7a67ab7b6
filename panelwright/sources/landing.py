"""List and read the raw response files that a downloader writes to the landing folder.

The layout is ``vintage_id=<id>/data_type=<type>/exchange_code=<code>/<arrival>_<key>.<json|csv|zip>``, where the
key is URL-encoded and feeds without an exchange use the code ``-``. Files that do not match this pattern are ignored,
so a download should get its final name only once it is complete.

There are millions of small files, and Spark's built-in file sources list them all on the driver and skip empty ones.
Here the driver lists only folders. Executor tasks list the files, and separate tasks read those left after filtering.
The folder must be accessible through ``pyarrow.fs``: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Collection, Iterable, Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from panelwright.functions.joins import spread

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTITION_COLUMNS = ("vintage_id", "data_type", "exchange_code")

_FILE_NAME_PATTERN = r"r'^(\d+)_(.+)\.(json|csv|zip)$'"
_BYTES_PER_BATCH = 16 * 1024 * 1024


class LandingFolderDataSource(DataSource):
    """Data source that lists landing file metadata, with one partition per vintage, feed and exchange.

    To prune partitions, set an option named after a partition column to a JSON array of the values to include.
    """

    @classmethod
    def name(cls) -> str:
        return "landing_folders"

    def schema(self) -> str:
        partition_schema = ", ".join(f"{column} string" for column in PARTITION_COLUMNS)
        return (
            f"path string, n_bytes bigint, modified_micros bigint, {partition_schema}"
        )

    def reader(self, schema: object) -> DataSourceReader:
        filters = {
            column: set(json.loads(self.options[column]))
            for column in PARTITION_COLUMNS
            if column in self.options
        }
        return _LandingFolderReader(self.options["path"], filters)


class _LandingFolderReader(DataSourceReader):
    def __init__(
        self, location: str, partition_filters: Mapping[str, Collection[str]]
    ) -> None:
        self._location = location
        self._wanted = partition_filters

    def partitions(self) -> list[InputPartition]:
        file_system, root = _resolve_file_system(self._location)
        folders = [root]
        for column in PARTITION_COLUMNS:
            entries = (
                entry
                for folder in folders
                for entry in file_system.get_file_info(fs.FileSelector(folder))
            )
            folders = [
                entry.path
                for entry in entries
                if not entry.is_file and entry.base_name.startswith(f"{column}=")
            ]
            if column in self._wanted:
                folders = [
                    folder
                    for folder in folders
                    if _parse_partition_value(folder) in self._wanted[column]
                ]
        return [InputPartition(folder) for folder in sorted(folders)]

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        if partition is not None:
            partition_values = [
                _parse_partition_value(name)
                for name in partition.value.split("/")[-len(PARTITION_COLUMNS) :]
            ]
            for entry in _resolve_file_system(self._location)[0].get_file_info(
                fs.FileSelector(partition.value)
            ):
                if entry.is_file:
                    yield entry.path, entry.size, entry.mtime_ns // 1000, *partition_values


def list_responses(
    spark: SparkSession,
    folder: str,
    vintages: Collection[str] | None = None,
    feeds: Collection[str] | None = None,
    exchanges: Collection[str] | None = None,
) -> DataFrame:
    """Return the ``path`` and payload metadata of each response file, including empty files.

    Only partitions for the given vintages, feeds and exchanges are listed. Files whose arrival number overflows
    a 64-bit integer are skipped.
    """
    partition_filters = dict(zip(PARTITION_COLUMNS, (vintages, feeds, exchanges)))
    if any(isinstance(values, str) for values in partition_filters.values()):
        raise TypeError(
            "Pass lists of campaigns, feeds and exchanges, not single texts."
        )
    options = {
        column: json.dumps(list(values))
        for column, values in partition_filters.items()
        if values is not None
    }
    spark.dataSource.register(LandingFolderDataSource)
    files_df = (
        spark.read.format(LandingFolderDataSource.name())
        .options(**options)
        .load(folder)
    )
    arrival, key = (
        f"regexp_extract(substring_index(path, '/', -1), {_FILE_NAME_PATTERN}, {group})"
        for group in (1, 2)
    )
    return files_df.selectExpr(
        f"try_cast({arrival} AS bigint) AS arrival",
        "data_type",
        "nullif(exchange_code, '-') AS exchange_code",
        f"coalesce(try_url_decode({key}), {key}) AS source_key",
        "CAST(timestamp_micros(modified_micros) AS timestamp_ntz) AS fetched_at",
        "vintage_id",
        "path",
        "n_bytes",
    ).filter("arrival IS NOT NULL")


def read_responses(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the payloads of files that :func:`list_responses` found in ``folder``.

    Files are repartitioned by path so that a large folder is read in parallel across all tasks.
    """

    def read_file_contents(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, _ = _resolve_file_system(folder)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end_index, path in enumerate(batch["path"].to_pylist(), start=1):
                with file_system.open_input_stream(path, compression=None) as file:
                    contents.append(file.readall())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end_index == len(batch):
                    yield batch[end_index - len(contents) : end_index].append_column(
                        "content", pa.array(contents)
                    )
                    contents, buffered_bytes = [], 0

    df = spread(listing_df, "path").mapInArrow(
        read_file_contents, listing_df.selectExpr("*", "binary(NULL) AS content").schema
    )
    return df.selectExpr(
        "* EXCEPT (path, n_bytes, content)",
        "IF(endswith(path, '.zip'), NULL, make_valid_utf8(string(content))) AS body",
        "IF(endswith(path, '.zip'), content, NULL) AS archive",
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one payload row per response file. An empty file yields an empty body, which all loaders mark as failed."""
    return read_responses(list_responses(spark, folder), folder)


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("/")[2].partition("=")[2])


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a file system and a path within it. Hadoop schemes such as ``s3a`` are supported."""
    if re.match(r"(?!file:)\w+://", location):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", location)
