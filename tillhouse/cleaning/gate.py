"""Data quality gate that rejects a delivery with too many invalid records before any of it is published."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json, xxhash64

from tillhouse.cleaning.rules import CleaningRules
from tillhouse.cleaning.steps import validate_latest, counters
from tillhouse.functions.columns import alias_columns
from tillhouse.sources.feeds import InvalidDeliveryError, filter_changed_since
from tillhouse.storage.tables import Table, Warehouse


@dataclass(frozen=True)
class QualityGate:
    """A limit on the share of a source's new records that cleaning may drop. The default skips the check entirely."""

    max_dropped_share: float = 1.0

    def check(
        self,
        warehouse: Warehouse,
        records: DataFrame,
        rules: CleaningRules,
        next_start: datetime | None,
    ) -> None:
        """Raise ``InvalidDeliveryError`` if the drop rate of new records exceeds the limit, regardless of batch size.

        On success, store hashes of the records that the next run will re-read from ``next_start``. The checkpoint only
        advances on valid records, so an idle source's delta may contain only previously rejected ones. These have
        already passed the gate and are excluded from the drop rate.
        """
        if self.max_dropped_share >= 1:
            return
        digest_table = Table(f"passed_gate_{rules.feed.name}", {"digest": "bigint"})
        hashed_records = records.withColumn("digest", xxhash64(to_json(struct("*"))))
        new_records = hashed_records.join(
            warehouse.read(digest_table), "digest", "left_anti"
        )
        counts = (
            validate_latest(new_records, rules).agg(*alias_columns(counters())).first()
        )
        if counts.dropped > self.max_dropped_share * counts.extracted:
            drop_summary = f"{counts.dropped} of the {counts.extracted} new records"
            raise InvalidDeliveryError(
                f"Cleaning dropped {drop_summary} of {rules.feed.name}."
            )
        warehouse.replace(
            digest_table,
            filter_changed_since(hashed_records, rules.feed, next_start)
            .select("digest")
            .distinct(),
        )
