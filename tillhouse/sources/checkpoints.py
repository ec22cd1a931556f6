"""Per-source checkpoints: the timestamp of the latest valid row loaded. Incremental runs read only newer rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql.functions import col

from tillhouse.dates import utc_now
from tillhouse.frames import create_empty_df
from tillhouse.functions.times import TIMESTAMP_TYPE
from tillhouse.sources.feeds import FEEDS
from tillhouse.storage.control import upsert_control_rows
from tillhouse.storage.tables import Table, Warehouse

LOAD_STATE = Table(
    "load_state",
    {
        "source_name": "string",
        "last_extracted_at": TIMESTAMP_TYPE,
        "updated_at": TIMESTAMP_TYPE,
    },
    key=("source_name",),
)


def read_checkpoints(warehouse: Warehouse) -> dict[str, datetime | None]:
    """Return the stored checkpoints of the four sources, keyed by source name."""
    rows = (
        warehouse.read(LOAD_STATE)
        .where(col("source_name").isin([feed.name for feed in FEEDS]))
        .collect()
    )
    return {row.source_name: row.last_extracted_at for row in rows}


def save_checkpoints(
    warehouse: Warehouse, checkpoints: Mapping[str, datetime | None]
) -> None:
    """Upsert checkpoints with a fresh ``updated_at``, even if they move backwards. None keeps the stored value."""
    rows = [
        {"source_name": name, "last_extracted_at": checkpoint, "updated_at": utc_now()}
        for name, checkpoint in checkpoints.items()
        if checkpoint is not None
    ]
    if rows:
        upsert_control_rows(warehouse.table(LOAD_STATE), rows)


def reset_checkpoints(warehouse: Warehouse) -> None:
    """Truncate the checkpoint table so that the next incremental run does a full load."""
    warehouse.replace(LOAD_STATE, create_empty_df(warehouse.spark, LOAD_STATE.schema))
