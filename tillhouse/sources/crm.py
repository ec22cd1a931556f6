"""Read customers directly from the CRM database over JDBC."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.feeds import CUSTOMER_FEED

DEFAULT_JDBC_CONNECTIONS = 32
SAFE_ID_PATTERN = re.compile(r"[\w .:-]+")  # needs no escaping in any SQL dialect


def read_crm_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    connections: int = DEFAULT_JDBC_CONNECTIONS,
) -> DataFrame:
    """Read the declared columns over JDBC, partitioned into equal-sized ``id`` ranges computed by the database.

    Spark pushes the column selection and any later checkpoint filter down to the database.
    """
    options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **properties}
    ntile_query = (
        f"SELECT id, NTILE({connections:d}) OVER (ORDER BY id) AS part FROM {table}"
    )
    min_ids = spark.read.jdbc(
        url,
        f"(SELECT part, MIN(id) AS id FROM ({ntile_query}) p GROUP BY part) f",
        properties=options,
    )
    boundaries = [
        min_id
        for _, min_id in sorted(min_ids.collect())[1:]
        if SAFE_ID_PATTERN.fullmatch(str(min_id or ""))
    ]
    df = spark.read.jdbc(
        url,
        table,
        predicates=build_partition_predicates(boundaries),
        properties=options,
    )
    return df.select(
        *(name for name in CUSTOMER_FEED.cells if name in map(str.lower, df.columns))
    )


def build_partition_predicates(boundaries: Sequence[str]) -> list[str]:
    """Build predicates such that every row matches exactly one. ``boundaries`` must be in the database's sort order."""
    if not boundaries:
        return ["1 = 1"]
    return [
        f"(id IS NULL OR id < '{boundaries[0]}')",
        *(f"id >= '{low}' AND id < '{high}'" for low, high in pairwise(boundaries)),
        f"id >= '{boundaries[-1]}'",
    ]


def redact_jdbc_url(url: str) -> str:
    """Strip the user info and parameters from a JDBC URL, since they may contain a password."""
    return re.sub(r"^(jdbc:\w+:(?://)?).*@", r"\1", re.split("[?;]", url)[0])
