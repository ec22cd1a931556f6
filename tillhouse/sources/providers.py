"""Pluggable source providers for load runs.

A provider is any callable that takes the source's checkpoint, or None, and returns a DataFrame of records. It may use
the checkpoint to fetch less data; the run reapplies the filter regardless. A run takes one provider per source name,
so each can be swapped independently.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from itertools import count
from time import sleep
from typing import TypeVar

from pyspark import errors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillhouse.sources.crm import (
    DEFAULT_JDBC_CONNECTIONS,
    redact_jdbc_url,
    read_crm_table,
)
from tillhouse.sources.feeds import (
    FEEDS,
    INVENTORY_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    InvalidDeliveryError,
    Feed,
    feed_path,
    read_raw_feed,
)
from tillhouse.sources.json_documents import (
    unpack_inventory_pages,
    unpack_product_files,
)
from tillhouse.sources.landed import (
    read_text_files,
    landed_files,
    write_unpacked_records,
)
from tillhouse.sources.till_csv import read_export_folder, unpack_sales_files
from tillhouse.storage.tables import Warehouse

log = logging.getLogger(__name__)

Provider = Callable[[datetime | None], DataFrame]
Result = TypeVar("Result")

UNPACKERS = {
    PRODUCT_FEED.name: unpack_product_files,
    SALES_FEED.name: unpack_sales_files,
    INVENTORY_FEED.name: unpack_inventory_pages,
}
# Deterministic errors that would recur on a retry with the same records
NON_RETRYABLE_ERRORS = (
    InvalidDeliveryError,
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.NumberFormatException,
)


@dataclass(frozen=True)
class NamedProvider:
    """A provider labelled with the path, table or URL it reads from."""

    origin: str
    read: Provider

    def __call__(self, checkpoint: datetime | None) -> DataFrame:
        return self.read(checkpoint)


def describe_provider(provider: Provider) -> str:
    if isinstance(provider, NamedProvider):
        return provider.origin
    return f"provider {getattr(provider, '__qualname__', type(provider).__name__)}"


def table_provider(spark: SparkSession, data_dir: str, feed: Feed) -> Provider:
    """Create a provider that reads the source's table in ``data_dir``."""
    return NamedProvider(
        feed_path(data_dir, feed), lambda _: read_raw_feed(spark, data_dir, feed)
    )


def file_provider(warehouse: Warehouse, path: str, feed: Feed) -> Provider:
    """Create a provider that reads whole CSV or JSON files. ``path`` may be a file, a directory or a glob pattern."""
    return NamedProvider(
        path,
        lambda _: _unpack_records(
            warehouse, feed, read_text_files(warehouse.spark, path)
        ),
    )


def bulk_sales_provider(spark: SparkSession, path: str) -> Provider:
    """Create a provider for sales CSVs too large to read whole. They need the standard header and one line per sale."""
    return NamedProvider(
        path,
        lambda _: read_export_folder(spark, path, SALES_FEED.cells, splittable=True),
    )


def crm_provider(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    connections: int = DEFAULT_JDBC_CONNECTIONS,
) -> Provider:
    """Create a provider that reads customers from the CRM database over parallel JDBC connections."""
    origin = f"table {table} at {redact_jdbc_url(url)}"
    return NamedProvider(
        origin,
        lambda _: read_crm_table(spark, url, table, properties or {}, connections),
    )


def landed_provider(warehouse: Warehouse, data_dir: str, feed: Feed) -> Provider:
    """Create a provider that reads the source's files from the ``landed_files`` table in ``data_dir``."""

    def read_records(checkpoint: datetime | None) -> DataFrame:
        return _unpack_records(
            warehouse, feed, landed_files(warehouse.spark, data_dir, feed)
        )

    return NamedProvider(f"landed files in {data_dir}", read_records)


def _unpack_records(warehouse: Warehouse, feed: Feed, files: DataFrame) -> DataFrame:
    """Parse files and quarantine malformed input. Timestamp ties between versions go to the later file and line."""
    parsed_df = write_unpacked_records(warehouse, feed, UNPACKERS[feed.name](files))
    return parsed_df.select(struct("file_id", "position").alias("seq"), *feed.cells)


def table_providers(spark: SparkSession, data_dir: str) -> dict[str, Provider]:
    """Create table providers for all four sources, keyed by source name."""
    return {feed.name: table_provider(spark, data_dir, feed) for feed in FEEDS}


def landed_providers(warehouse: Warehouse, data_dir: str) -> dict[str, Provider]:
    """Create providers that read sales, products and stock from landed files, and customers from the CRM table."""
    file_providers = {
        feed.name: landed_provider(warehouse, data_dir, feed)
        for feed in FEEDS
        if feed.name in UNPACKERS
    }
    return table_providers(warehouse.spark, data_dir) | file_providers


class SourceUnavailableError(RuntimeError):
    """Raised when a source still can't be read after all retries."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry failed source reads with exponential backoff, up to a maximum number of attempts."""

    attempts: int = 3
    first_pause_seconds: float = 1.0

    def read(self, source_name: str, job: Callable[[], Result]) -> Result:
        """Run ``job`` with retries. It must trigger a Spark action, since a lazy DataFrame only fails on evaluation."""
        for attempt in count(1):
            try:
                return job()
            except NON_RETRYABLE_ERRORS:
                raise
            except Exception as error:
                if attempt >= self.attempts:
                    raise SourceUnavailableError(
                        f"Gave up on source {source_name} at attempt {attempt}: {error}"
                    ) from error
                log.warning(
                    "Reading %s failed and will be tried again: %s", source_name, error
                )
                sleep(self.first_pause_seconds * 2 ** (attempt - 1))
