"""Write accepted and rejected records to separate partitions in a single pass over the input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tillhouse.storage.tables import Partitioning, Table

ACCEPTED, REJECTED = "accepted", "rejected"


def outcome_table(name: str) -> Table:
    """Define a table partitioned into ``ACCEPTED`` and ``REJECTED`` by the boolean ``accepted`` column."""
    return Table(
        name, partitioning=Partitioning("outcome", "accepted", _outcome_partition)
    )


def _outcome_partition(accepted: str) -> Column:
    return when(col(accepted), ACCEPTED).otherwise(REJECTED)
