"""Copy-on-write merges into stored tables.

An upsert first scans only the key columns to find the files that contain incoming keys. It compares the rows in those
files with the incoming rows, then rewrites only the files in which a value changes. A single correction therefore
rewrites one file regardless of table size, and reloading the same rows rewrites none.

Rows are compared by a hash of their values, so only new and changed rows have to be shuffled in full. The unchanged
rows of a rewritten file are written by the task that reads them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.frames import conform_to_schema, union_all
from tillhouse.functions.columns import is_true
from tillhouse.operators.key_sets import IS_CANDIDATE, KeySet
from tillhouse.operators.keys import with_surrogate_keys
from tillhouse.storage.keyed import find_files_with_keys
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.tables import SEED_PART, Draft, StoredTable, Table

log = logging.getLogger(__name__)

UpdateCondition = Callable[
    [Column, Column], Column
]  # (stored row, incoming row) -> whether the update is allowed

# Max keys to broadcast. IDs compress so well that Spark would otherwise try to broadcast key sets that are too large.
FEW_KEYS = 500_000
RELOAD_THRESHOLD = 0.25  # ratio of incoming to stored rows at which file pruning costs more than it saves
SMALL_FILE_BYTES = 256 << 10  # smaller files are compacted when they are rewritten


@dataclass(frozen=True)
class MergeResult:
    """A table's next version and the metrics of the merge that produced it."""

    draft: Draft
    inserted: int
    updated: int
    highest_key_before: int
    matches: DataFrame | None = (
        None  # upsert only: each matched key, with ``is_replaced`` and the ``stored`` row
    )
    superseded: DataFrame | None = (
        None  # upsert only: the stored rows replaced by ``draft.written()``
    )

    def read(self) -> DataFrame:
        return self.draft.read()

    def read_with_is_new(self) -> DataFrame:
        return self.read().withColumn(
            "is_new", col(self.draft.table.surrogate_key) > self.highest_key_before
        )

    def read_with_actions(self) -> DataFrame:
        """Read all rows with their upsert ``action``: inserted, updated, stale (matched, not replaced) or untouched."""
        table = self.draft.table
        is_replaced = col("is_replaced")
        action = (
            when(col("is_new"), "inserted")
            .when(is_replaced, "updated")
            .when(~is_replaced, "stale")
        )
        joined = self.read_with_is_new().join(self.matches, list(table.key), "left")
        return joined.select(
            *table.schema, action.otherwise("untouched").alias("action")
        )

    def publish(self, **notes: object) -> MergeResult:
        published = self.draft.publish(**notes)
        log.info(
            "Merged into %s: %d inserted, %d updated",
            published.table.name,
            self.inserted,
            self.updated,
        )
        return replace(self, draft=published)


def draft_upsert(
    target: StoredTable,
    incoming: DataFrame,
    size: int,
    insert_only: Sequence[str] = (),
    guard: UpdateCondition | None = None,
    volatile: KeySet | None = None,
) -> MergeResult:
    """Upsert ``size`` incoming rows on the table's key, which must be unique and non-null on both sides.

    A matched row is updated unless ``guard`` rejects the update, but keeps its surrogate key and ``insert_only``
    columns. New rows get surrogate keys above the current maximum. ``incoming`` is read several times.

    ``volatile`` holds the keys that later upserts are expected to change. Their rows are written to separate files so
    that those upserts don't rewrite the other files. This affects only the file layout, not the data.
    """
    table = target.table
    key_columns = list(target.table.key)
    preserved_columns = [table.surrogate_key, *insert_only]
    is_changed = col("is_changed")
    incoming = conform_to_schema(
        incoming,
        {
            name: dtype
            for name, dtype in table.schema.items()
            if name != table.surrogate_key
        },
    )
    joined = _match_incoming_keys(target, incoming, size, preserved_columns, guard)
    match_status, metrics = materialize_with_metrics(
        joined.select(
            *key_columns,
            "is_replaced",
            "is_changed",
            when(is_changed, col("file")).alias("file"),
            when(is_changed, col("kept")).alias("kept"),
        ),
        matched=count("is_changed"),
        replaced=count_if("is_replaced"),
        changed=count_if(is_changed),
        files=collect_set("file"),
    )
    inserted = size - metrics["matched"]
    max_stored_key = _get_max_surrogate_key(target)
    # The first load that inserts a row also migrates any seed data to the table's own layout.
    parts_to_rewrite = [*metrics["files"], SEED_PART] if inserted else metrics["files"]

    changed_keys = build_key_set(
        match_status.where(is_changed).select(*key_columns), metrics["changed"]
    )
    updates = changed_keys.matching(
        incoming,
        match_status.where(is_changed).select(*key_columns, "is_changed", "kept"),
    )
    if inserted:
        if inserted < metrics["matched"]:
            inserts = build_key_set(
                match_status.where(is_changed.isNull()).select(*key_columns), inserted
            ).matching(incoming)
        else:
            matched_keys = build_key_set(
                match_status.where(is_changed.isNotNull()).select(*key_columns),
                metrics["matched"],
            )
            inserts = union_all(matched_keys.others(incoming))
        upserts = updates.unionByName(inserts, allowMissingColumns=True)
        keyed_rows = with_surrogate_keys(
            upserts, table.surrogate_key, key_columns, max_stored_key, size
        )
    else:
        keyed_rows = updates.withColumn(table.surrogate_key, lit(None))
    preserved_values = {
        name: when(is_changed, col("kept")[name]).otherwise(col(name))
        for name in preserved_columns
    }
    changed_rows = conform_to_schema(
        keyed_rows.withColumns(preserved_values), table.schema
    )

    well_partitioned, fragmented = _split_by_shuffle_need(target, parts_to_rewrite)
    passthrough, shuffled_unchanged = changed_keys.others(well_partitioned)
    to_shuffle = union_all(
        [changed_rows, shuffled_unchanged, *changed_keys.others(fragmented)]
    )
    rows = _repartition_for_write(table, passthrough, to_shuffle, volatile)
    draft = target.draft(
        rows,
        replacing=parts_to_rewrite,
        gather=False,
        highest_key=F.max(table.surrogate_key),
    )
    result = _build_merge_result(draft, inserted, metrics["replaced"], max_stored_key)
    return replace(
        result,
        matches=joined.where(isnotnull("file")),
        superseded=target.read(parts_to_rewrite),
    )


def draft_insert(
    target: StoredTable, incoming: DataFrame, size: int, unique_by: Sequence[str]
) -> MergeResult:
    """Append about ``size`` rows of a single partition with new surrogate keys, without rewriting existing files."""
    surrogate_key = target.table.surrogate_key
    max_stored_key = _get_max_surrogate_key(target)
    keyed_rows = with_surrogate_keys(
        incoming, surrogate_key, unique_by, max_stored_key, size
    )
    draft = target.draft_append(
        keyed_rows, gather=False, highest_key=F.max(surrogate_key)
    )
    return _build_merge_result(draft, draft.measures["rows"], 0, max_stored_key)


def build_key_set(keys: DataFrame, size: int) -> KeySet:
    return KeySet(keys, size, are_few=size <= FEW_KEYS)


def _match_incoming_keys(
    target: StoredTable,
    incoming: DataFrame,
    size: int,
    preserved_columns: Sequence[str],
    guard: UpdateCondition | None,
) -> DataFrame:
    """Return each incoming key with its ``stored`` row, ``kept`` columns, ``file`` and update flags (null if new)."""
    schema = target.table.schema
    key_columns = list(target.table.key)
    compared_columns = [name for name in schema if name not in preserved_columns]
    # xxhash64 skips nulls, so null flags are hashed too. Hashes are only compared between rows with the same key.
    row_hash = xxhash64(*compared_columns, *map(isnull, compared_columns))
    incoming_keys = build_key_set(incoming.select(*key_columns).distinct(), size)
    is_reload = (
        not incoming_keys.are_few and size >= RELOAD_THRESHOLD * target.read().count()
    )
    candidates = incoming_keys.flagged(
        target.read_located(
            None if is_reload else find_files_with_keys(target, incoming_keys)
        )
    ).where(IS_CANDIDATE)
    stored = candidates.withColumn("digest", row_hash).alias("old").hint("merge")
    joined = (
        incoming.withColumn("digest", row_hash)
        .alias("new")
        .join(stored, key_columns, "left")
    )

    def to_struct(side: str, columns: Iterable[str]) -> Column:
        return struct(
            *(name if name in key_columns else f"{side}.{name}" for name in columns)
        )

    is_replaced = (
        is_true(guard(to_struct("old", schema), to_struct("new", compared_columns)))
        if guard
        else lit(True)
    )
    is_matched = isnotnull("file")
    hash_differs = col("old.digest") != col("new.digest")
    return joined.select(
        *key_columns,
        "file",
        to_struct("old", schema).alias("stored"),
        to_struct("old", preserved_columns).alias("kept"),
        when(is_matched, is_replaced).alias("is_replaced"),
        when(is_matched, is_replaced & hash_differs).alias("is_changed"),
    )


def _split_by_shuffle_need(
    target: StoredTable, parts: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows in ``parts`` into those that can be written without a shuffle and those that need one."""
    files = [part for part in parts if part != SEED_PART]
    rows = target.read(files)
    seed_rows = target.read({SEED_PART} & {*parts})
    is_large = col("_metadata.file_size") >= SMALL_FILE_BYTES if files else lit(True)
    if (
        SEED_PART in parts
        and SEED_PART in target.partitions
        and _is_well_partitioned(seed_rows, target.table)
    ):
        return rows.where(is_large).union(seed_rows), rows.where(~is_large)
    return rows.where(is_large), rows.where(~is_large).union(seed_rows)


def _is_well_partitioned(rows: DataFrame, table: Table) -> bool:
    """Return whether writing the rows without a shuffle produces at most twice as many files as repartitioning."""
    if not table.partitioning:
        return False
    files = rows.select(
        spark_partition_id().alias("task"), table.partitioning.value.alias("folder")
    ).distinct()
    num_files, num_tasks, num_partitions = files.agg(
        count("*"), *(F.size(collect_set(name)) for name in files.columns)
    ).first()
    return num_files <= 2 * (num_tasks + num_partitions)


def _repartition_for_write(
    table: Table, passthrough: DataFrame, to_shuffle: DataFrame, volatile: KeySet | None
) -> DataFrame:
    """Return all rows partitioned for writing, shuffling only ``to_shuffle`` and any rows flagged as volatile."""
    if volatile is None:
        return passthrough.unionByName(table.gather(to_shuffle))
    passthrough = volatile.flagged(passthrough)
    to_shuffle = volatile.flagged(to_shuffle)
    is_volatile = col(IS_CANDIDATE)
    repartitioned = table.gather(
        to_shuffle.unionByName(passthrough.where(is_volatile)), IS_CANDIDATE
    )
    return passthrough.where(~is_volatile).unionByName(repartitioned).drop(IS_CANDIDATE)


def _get_max_surrogate_key(target: StoredTable) -> int:
    """Return the max surrogate key. Every merge records it in the table metadata, so only seed tables need a scan."""
    if "highest_key" in target.notes:
        return target.notes["highest_key"]
    return (
        target.read()
        .agg(greatest(F.max(target.table.surrogate_key), lit(0)))
        .first()[0]
    )


def _build_merge_result(
    draft: Draft, inserted: int, updated: int, max_stored_key: int
) -> MergeResult:
    draft_with_metadata = draft.with_notes(
        highest_key=max(draft.measures["highest_key"] or 0, max_stored_key),
        last_merge={"inserted": inserted, "updated": updated},
    )
    return MergeResult(draft_with_metadata, inserted, updated, max_stored_key)
