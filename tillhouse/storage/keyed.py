"""Read and replace rows by key, skipping files that contain no matching keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, lit

from tillhouse.frames import conform_to_schema
from tillhouse.operators.key_sets import KeySet
from tillhouse.storage.tables import SEED_PART, Draft, StoredTable


def find_files_with_keys(snapshot: StoredTable, keys: DataFrame | KeySet) -> list[str]:
    """Return the files containing any of the keys. A seed table is always included, as it has no sort order to prune by.

    Only key columns are scanned, and a min/max filter lets Parquet skip files outside the key range.
    Partitions are pruned before listing if the key includes the partitioning column.
    """
    keys_df = keys.keys if isinstance(keys, KeySet) else keys
    key_columns = list(snapshot.table.key)
    partitioning = snapshot.table.partitioning
    seed_parts = {SEED_PART} & {*snapshot.partitions}
    partitions = {*snapshot.partitions} - {SEED_PART}
    if not partitions:
        return [*seed_parts]
    if partitioning and partitioning.column in key_columns:
        partitions &= {
            *keys_df.agg(collect_set(partitioning.value.cast("string"))).first()[0]
        }
    df = snapshot.read_located(partitions)
    key_ranges = keys_df.agg(
        *(array(F.min(name), F.max(name)).cast("array<string>") for name in key_columns)
    ).first()
    for name, bounds in zip(key_columns, key_ranges, strict=True):
        df = df.where(
            col(name).between(
                *(lit(bound).cast(snapshot.table.schema[name]) for bound in bounds)
            )
        )
    matched_df = (
        keys.matching(df)
        if isinstance(keys, KeySet)
        else df.join(keys_df, key_columns, "left_semi")
    )
    return [*seed_parts, *matched_df.agg(collect_set("file")).first()[0]]


@dataclass(frozen=True)
class KeyedRows:
    """The rows of a table that match a set of key values. The table's key need not be unique."""

    stored: StoredTable
    keys: DataFrame
    files: list[str]

    @classmethod
    def of(cls, snapshot: StoredTable, keys_df: DataFrame) -> KeyedRows:
        distinct_keys_df = keys_df.select(*snapshot.table.key).distinct()
        return cls(
            snapshot, distinct_keys_df, find_files_with_keys(snapshot, distinct_keys_df)
        )

    def read(self) -> DataFrame:
        return self._in_files("left_semi")

    def draft_replacement(self, df: DataFrame) -> Draft:
        """Stage the table's next version, replacing the matching rows with ``df``."""
        merged_df = self._in_files("left_anti").union(
            conform_to_schema(df, self.stored.table.schema)
        )
        return self.stored.draft(merged_df, replacing=self.files)

    def _in_files(self, join_type: str) -> DataFrame:
        table = self.stored.table
        return (
            self.stored.read(self.files)
            .join(self.keys, list(table.key), join_type)
            .select(*table.schema)
        )
