"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before writing, so it can neither read the table it replaces nor recover from a
failure. Here each write goes to a new directory and becomes visible once a numbered version manifest lists it::

    <warehouse>/<table>/data/<write>/[<partition>=<value>/]*.parquet
    <warehouse>/<table>/versions/0000000007.json

All I/O goes through Spark, and files are immutable. A manifest lists whole directories unless some of a directory's
files have been replaced, in which case it lists the remaining files individually.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index

from tillhouse.dates import utc_now
from tillhouse.frames import Schema, conform_to_schema, to_ddl, create_empty_df
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.retention import WriteTracker
from tillhouse.storage.scratch import observe_metrics, create_scratch_dir

# Special partition names that are not derived from a column value
SEED_PART = "opening"  # the plain Parquet table that seeds a table, used until its rows are first rewritten
UNPARTITIONED = "all"

DATA_DIR = "data"
ROWS_PER_FILE = 2_000_000  # limits write amplification for single-row updates


@dataclass(frozen=True)
class Partitioning:
    """Partition spec: one directory per ``transform(column)`` value, which must be a non-null date or plain word."""

    name: str
    column: str
    transform: Callable[[str], Column] = col

    @property
    def value(self) -> Column:
        return self.transform(self.column)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so each partition gets a few evenly sized files. Large partitions are split across tasks."""
        return (
            rows.withColumn(self.name, self.value)
            .hint("rebalance", self.name)
            .drop(self.name)
        )


@dataclass(frozen=True)
class Table:
    """A table definition: schema, keys and physical layout."""

    name: str
    schema: Schema | None = None  # None uses the schema of the last write
    key: tuple[str, ...] = ()
    surrogate_key: str | None = None
    partitioning: Partitioning | None = None
    sort_by: tuple[
        str, ...
    ] = ()  # each file covers one sorted range of these columns, which enables data skipping
    opening_schema: Schema | None = None  # schema of the seed table, if different
    upgrade: Callable[[DataFrame], DataFrame] | None = (
        None  # adds the columns missing from the seed table
    )

    def gather(self, rows: DataFrame, *leading_columns: str) -> DataFrame:
        """Repartition rows for writing. Sorted tables are range-partitioned by ``leading_columns`` first."""
        if self.sort_by:
            partition_exprs = [self.partitioning.value] if self.partitioning else []
            return rows.repartitionByRange(
                *leading_columns, *partition_exprs, *self.sort_by
            )
        return self.partitioning.gather(rows) if self.partitioning else rows


@dataclass(frozen=True)
class VersionManifest:
    """Metadata for one table version, stored as a JSON file."""

    number: int = 0
    schema: Schema | None = None
    folders: Mapping[str, list[str]] = field(
        default_factory=dict
    )  # data paths by partition
    notes: Mapping[str, Any] = field(
        default_factory=dict
    )  # commit metadata, such as a stream's last batch
    published_at: str = datetime.min.isoformat()


class VersionLog:
    """A table's version manifests, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, table_folder: str) -> None:
        self.spark = spark
        self.table_folder = table_folder

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if none. Exponential search avoids listing a long history."""
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda number: not self._file(number).exists(),
            )
            - 1
        )

    def read(self, number: int) -> VersionManifest:
        return VersionManifest(**json.loads(self._file(number).read_text()))

    def create(self, manifest: VersionManifest) -> None:
        self._file(manifest.number).create_text(json.dumps(asdict(manifest)))

    def _file(self, number: int) -> HadoopPath:
        return HadoopPath(
            self.spark, f"{self.table_folder}/versions/{number:010d}.json"
        )


@dataclass(frozen=True)
class StoredTable:
    """An immutable view of a table at one version, isolated from later writes.

    Each item in a ``parts`` argument is a partition name, or a directory or file path relative to the table root.
    """

    spark: SparkSession
    table: Table
    folder: str
    own_writes: WriteTracker
    version: VersionManifest

    @property
    def partitions(self) -> list[str]:
        return sorted(self.version.folders)

    @property
    def notes(self) -> Mapping[str, Any]:
        return self.version.notes

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table. If ``parts`` is given, all other paths are pruned without being listed."""
        paths = self._paths(parts)
        if not self._has_opening(parts):
            return self._read_folders(paths)
        return (
            self._read_opening().union(self._read_folders(paths))
            if paths
            else self._read_opening()
        )

    def read_located(self, parts: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but add each row's source ``file`` for copy-on-write updates. A seed table counts as one file."""
        paths = self._paths(parts)
        num_segments = (
            4 if self.table.partitioning else 3
        )  # data/<write>/[<partition>/]<file>
        file_path = (
            substring_index("_metadata.file_path", "/", -num_segments)
            if paths
            else lit("")
        )
        df = self._read_folders(paths).withColumn("file", file_path)
        return (
            df.union(self._read_opening().withColumn("file", lit(SEED_PART)))
            if self._has_opening(parts)
            else df
        )

    def draft(
        self,
        rows: DataFrame,
        /,
        replacing: Collection[str] | None = None,
        gather: bool = True,
        **metrics: Column,
    ) -> Draft:
        """Stage the next version by writing its data without publishing it.

        ``rows`` replace the parts in ``replacing``, or the whole table if it is None. Disable ``gather`` to skip the
        shuffle if each task already writes to few partitions. ``metrics`` are aggregates computed over ``rows``.
        """
        schema = dict(self.table.schema or rows.dtypes)
        write_dir = f"{DATA_DIR}/{uuid.uuid4().hex}"
        rows, observation = observe_metrics(
            self.table.gather(rows) if gather else rows, rows=count("*"), **metrics
        )
        partition_dirs = self._write(conform_to_schema(rows, schema), write_dir)
        metric_values = observation.get
        replaced_paths = self._paths(replacing)
        if not metric_values["rows"]:
            partition_dirs, replaced_paths = {}, [*replaced_paths, write_dir]

        folders = {} if replacing is None else self._folders_without({*replacing})
        folders |= {
            name: [*folders.get(name, ()), path]
            for name, path in partition_dirs.items()
        }
        manifest = VersionManifest(self.version.number + 1, schema, folders, self.notes)
        written_paths = list(partition_dirs.values())
        return Draft(
            self.spark,
            self.table,
            self.folder,
            self.own_writes,
            manifest,
            metric_values,
            written_paths,
            replaced_paths,
        )

    def draft_append(
        self, rows: DataFrame, /, gather: bool = True, **metrics: Column
    ) -> Draft:
        """Like ``draft``, but append to the existing rows."""
        return self.draft(rows, replacing=(), gather=gather, **metrics)

    def unused_paths(self, retention: timedelta) -> list[str]:
        """Return superseded or unpublished paths that no version within the ``retention`` period references."""
        referenced_paths: set[str] = set()
        for number in range(self.version.number, 0, -1):
            manifest = VersionLog(self.spark, self.folder).read(number)
            referenced_paths.update(*manifest.folders.values())
            if datetime.fromisoformat(manifest.published_at) <= utc_now() - retention:
                break
        ancestor_dirs = {
            path.rsplit("/", depth)[0] for path in referenced_paths for depth in (1, 2)
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for path in self._list(folder, "[^_.]*"):
                if path not in referenced_paths:
                    yield from (
                        find_unreferenced(path)
                        if path in ancestor_dirs
                        else [f"{self.folder}/{path}"]
                    )

        return list(find_unreferenced(DATA_DIR))

    def _has_opening(self, parts: Collection[str] | None) -> bool:
        return SEED_PART in self.version.folders and (
            parts is None or SEED_PART in parts
        )

    def _paths(self, parts: Collection[str] | None) -> list[str]:
        selected_parts = sorted(
            {*(self.partitions if parts is None else parts)} - {SEED_PART}
        )
        return [
            path
            for part in selected_parts
            for path in ([part] if "/" in part else self.version.folders.get(part, ()))
        ]

    def _folders_without(self, parts: set[str]) -> dict[str, list[str]]:
        dirs_to_expand = {posixpath.dirname(part) for part in parts}

        def exclude_replaced(paths: list[str]) -> list[str]:
            path_groups = (
                self._list(path, "*.parquet") if path in dirs_to_expand else [path]
                for path in paths
            )
            return [
                path for group in path_groups for path in group if path not in parts
            ]

        retained_paths = {
            name: exclude_replaced(paths)
            for name, paths in self.version.folders.items()
            if name not in parts
        }
        return {name: paths for name, paths in retained_paths.items() if paths}

    def _write(self, rows: DataFrame, write_dir: str) -> dict[str, str]:
        partitioning = self.table.partitioning
        output_dir = f"{self.folder}/{write_dir}"
        partition_columns = (
            {partitioning.name: partitioning.value} if partitioning else {}
        )
        if sort_columns := [*partition_columns, *self.table.sort_by]:
            rows = rows.withColumns(partition_columns).sortWithinPartitions(
                *sort_columns
            )
        rows.write.partitionBy(*partition_columns).option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).parquet(output_dir, compression="zstd")
        self.own_writes.folders.add(output_dir)
        if not partitioning:
            return {UNPARTITIONED: write_dir}
        return {path.rpartition("=")[2]: path for path in self._list(write_dir, "*=*")}

    def _list(self, folder: str, pattern: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in HadoopPath(
                self.spark, f"{self.folder}/{folder}/{pattern}"
            ).names()
        ]

    def _read_folders(self, paths: Collection[str]) -> DataFrame:
        schema = self.table.schema or self.version.schema
        if schema is None:
            raise LookupError(f"Table {self.table.name} has not been written yet.")
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *(f"{self.folder}/{path}" for path in paths)
        )

    def _read_opening(self) -> DataFrame:
        table = self.table
        df = self.spark.read.schema(
            to_ddl(table.opening_schema or table.schema)
        ).parquet(*self.version.folders[SEED_PART])
        if table.upgrade:
            df = table.upgrade(df)
        return conform_to_schema(df, table.schema) if table.opening_schema else df


@dataclass(frozen=True)
class Draft(StoredTable):
    """A staged table version, readable through this object but visible to other readers only after ``publish``."""

    measures: Mapping[
        str, Any
    ]  # write metrics; always includes ``rows``, the number of rows written
    written_paths: list[str]
    replaced_paths: list[str]

    def written(self) -> DataFrame:
        """Read only the rows written by this draft."""
        return self._read_folders(self.written_paths)

    def with_notes(self, **notes: Any) -> Draft:
        return replace(
            self, version=replace(self.version, notes={**self.notes, **notes})
        )

    def publish(self, **notes: Any) -> Draft:
        """Commit this draft as the current version. Raises ``FileExistsError`` if another writer committed first."""
        published = self.with_notes(**notes)
        VersionLog(self.spark, self.folder).create(
            replace(published.version, published_at=utc_now().isoformat())
        )
        self.own_writes.note_replaced(
            self.table.name, [f"{self.folder}/{path}" for path in self.replaced_paths]
        )
        return published


class Warehouse:
    """A directory of versioned tables.

    A table with no published version is read from its read-only seed table, ``<seed_dir>/<name>.parquet``, or is
    empty if there is none. Without ``folder``, the warehouse is temporary and is deleted on application exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        seed_dir: str | None = None,
        folder: str | None = None,
    ) -> None:
        if seed_dir is not None:
            hadoop_path = HadoopPath(spark, seed_dir)
            if not hadoop_path.exists():
                raise FileNotFoundError(seed_dir)
            seed_dir = hadoop_path.absolute()
        self.spark = spark
        self.opening_dir = seed_dir
        self.folder = (folder or create_scratch_dir(spark, "warehouse")).rstrip("/")
        self._own_writes = WriteTracker()

    def table(self, table: Table) -> StoredTable:
        """Return a snapshot of the table's current version."""
        table_dir = f"{self.folder}/{table.name}"
        seed_path = f"{self.opening_dir}/{table.name}.parquet"
        version_log = VersionLog(self.spark, table_dir)
        if latest_version := version_log.latest_number():
            manifest = version_log.read(latest_version)
        elif (
            self.opening_dir
            and table.schema
            and HadoopPath(self.spark, seed_path).exists()
        ):
            manifest = VersionManifest(folders={SEED_PART: [seed_path]})
        else:
            manifest = VersionManifest()
        return StoredTable(self.spark, table, table_dir, self._own_writes, manifest)

    def read(self, table: Table) -> DataFrame:
        return self.table(table).read()

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table and return the stored rows."""
        return self.table(table).draft(rows).publish().read()

    def expire(self, retention: timedelta) -> dict[str, Counter[str]]:
        """Delete data written through this instance that was superseded at least ``retention`` ago.

        ``retention`` must cover the longest-running read. Returns the deleted ``files`` and ``bytes`` by table name.
        """
        return self._own_writes.expire(self.spark, retention)

    def unused_paths(self, retention: timedelta = timedelta()) -> list[str]:
        """Return unreferenced paths across all tables and runs. An operator may delete them while no job is writing."""
        table_names = HadoopPath(self.spark, f"{self.folder}/*").names()
        return [
            path
            for name in table_names
            for path in self.table(Table(name)).unused_paths(retention)
        ]


def open_tables(spark: SparkSession, folder: str, *tables: Table) -> list[StoredTable]:
    """Load snapshots for a report from a warehouse or a directory of plain ``<name>.parquet`` tables. All must exist."""
    warehouse = Warehouse(spark, folder, folder)
    snapshots = [warehouse.table(table) for table in tables]
    if missing := [
        snapshot.table.name
        for snapshot in snapshots
        if snapshot.version == VersionManifest()
    ]:
        raise FileNotFoundError(f"{folder} has no table {', '.join(missing)}")
    return snapshots


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read each snapshot returned by ``open_tables`` into a DataFrame."""
    return [snapshot.read() for snapshot in open_tables(spark, folder, *tables)]
