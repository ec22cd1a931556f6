"""Clean up superseded table data. A run deletes only its own writes; older data is left to an operator."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tillhouse.dates import utc_now
from tillhouse.storage.files import HadoopPath


@dataclass
class WriteTracker:
    """Tracks the directories written by this run and the paths in them that published versions have superseded."""

    folders: set[str] = field(default_factory=set)
    replaced: deque[tuple[datetime, str, str]] = field(
        default_factory=deque
    )  # (replaced_at, table_name, path)

    def note_replaced(self, table_name: str, paths: Iterable[str]) -> None:
        self.replaced.extend(
            (utc_now(), table_name, path) for path in paths if self._holds(path)
        )

    def expire(
        self, spark: SparkSession, retention: timedelta
    ) -> dict[str, Counter[str]]:
        """Delete data superseded at least ``retention`` ago and return the deleted ``files`` and ``bytes`` per table.

        No current version references this data, so all tables remain readable if cleanup is interrupted.
        """
        if retention < timedelta():
            raise ValueError("The retention span cannot be negative.")
        deletion_stats: dict[str, Counter[str]] = defaultdict(Counter)
        while self.replaced and self.replaced[0][0] <= utc_now() - retention:
            _, table_name, path = self.replaced.popleft()
            hadoop_path = HadoopPath(spark, path)
            sizes = hadoop_path.data_file_sizes()
            hadoop_path.remove()
            deletion_stats[table_name].update(files=len(sizes), bytes=sum(sizes))
        return deletion_stats

    def _holds(self, path: str) -> bool:
        segments = path.split("/")
        return any(
            "/".join(segments[:depth]) in self.folders and ".." not in segments[depth:]
            for depth in range(1, len(segments) + 1)
        )
