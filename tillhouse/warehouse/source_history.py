"""Origin, extraction time and metrics per run and source. Unlike the staging tables, this is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.cleaning.steps import COUNTERS
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import TIMESTAMP_TYPE, format_iso_timestamp
from tillhouse.storage.tables import Table, Warehouse
from tillhouse.warehouse.run_log import LOAD_RUNS

SOURCE_HISTORY = Table(
    "load_sources",
    {
        "run_id": "string",
        "source_name": "string",
        "origin": "string",
        "extracted_at": TIMESTAMP_TYPE,
        "checkpoint_used": TIMESTAMP_TYPE,
        **dict.fromkeys(COUNTERS, "bigint"),
        "metric": "bigint",
        "sales_volume": MONEY_TYPE,
    },
    key=("run_id",),
)


def get_source_history(warehouse: Warehouse, *run_ids: str) -> DataFrame:
    """Return one row per run and loaded source, optionally filtered by ``run_ids``, with run times as ISO-8601 strings.

    Depending on the source, ``metric`` counts items sold, active products, valid emails or units in stock.
    ``sales_volume`` is only populated for sales.
    """
    sources = warehouse.read(SOURCE_HISTORY)
    filtered_sources = (
        sources.where(col("run_id").isin(*run_ids)) if run_ids else sources
    )
    return filtered_sources.join(warehouse.read(LOAD_RUNS), "run_id").select(
        "source_name",
        "run_id",
        "run_type",
        *(
            format_iso_timestamp(name).alias(name)
            for name in ("started_at", "finished_at")
        ),
        *sources.drop("run_id", "source_name").columns,
    )
