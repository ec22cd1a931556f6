"""Single-file control tables with one row per source or per run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.functions import col

from tillhouse.frames import create_local_df
from tillhouse.storage.tables import StoredTable


def upsert_control_rows(
    target: StoredTable, rows: Sequence[Mapping[str, object]]
) -> None:
    """Upsert rows into a control table by key."""
    (key_column,) = target.table.key
    unchanged_df = target.read().where(
        ~col(key_column).isin([row[key_column] for row in rows])
    )
    target.draft(
        unchanged_df.union(
            create_local_df(target.spark, rows, target.table.schema)
        ).coalesce(1)
    ).publish()
