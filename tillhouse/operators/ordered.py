"""Row numbers, running totals and lag/lead over groups of any size.

A window processes each group in a single task. Here the rows are range-partitioned into slices of similar size,
regardless of group boundaries. Windows run within each slice, and the values carried between slices are computed
from one summary row per slice and group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from tillhouse.functions.columns import ColumnOrName, alias_columns, or_default
from tillhouse.storage.scratch import materialize

SLICE_COLUMN = "slice_number"


def top_n_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top rows with a leading 1-based ``position`` column. Each task emits at most ``limit`` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows. Create with ``OrderedRows.of``; methods return a new instance, ``rows`` the result."""

    sliced: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[ColumnOrName]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        group_by: Sequence[str] = (),
    ) -> OrderedRows:
        """Range-partition ``rows``. ``order_by`` must be unique within a group, and ``group_by`` columns non-null.

        The slices are materialized because Spark samples the range boundaries, which could change on recomputation.
        """
        sliced = rows.repartitionByRange(*group_by, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
        return cls(materialize(sliced), group_by, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, **values: Column) -> OrderedRows:
        """Add a running sum of each value within its group, including the current row. Values must be non-null."""
        preceding_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {name: F.sum(value) for name, value in values.items()}
        return self._combine(
            summaries=sums,
            carried={name: F.sum(name).over(preceding_slices) for name in sums},
            results={
                name: or_default(f"carried.{name}", 0) + sums[name].over(running_window)
                for name in sums
            },
        )

    def with_row_number(self, name: str) -> OrderedRows:
        """Add the 1-based row number within each group."""
        return self.with_running_sums(**{name: lit(1)})

    def with_previous(self, name: str, value: ColumnOrName) -> OrderedRows:
        """Add the previous row's ``value`` (lag), or null for a group's first row. ``value`` must be non-null."""
        return self._with_neighbour(name, value, step=lag, edge=max_by)

    def with_next(self, name: str, value: ColumnOrName) -> OrderedRows:
        """Add the next row's ``value`` (lead), or null for a group's last row. ``value`` must be non-null."""
        return self._with_neighbour(name, value, step=lead, edge=min_by)

    def _with_neighbour(
        self,
        name: str,
        value: ColumnOrName,
        step: Callable[..., Column],
        edge: Callable[..., Column],
    ) -> OrderedRows:
        if not all(isinstance(sort_key, str) for sort_key in self.order_by):
            raise ValueError(
                "Neighbouring rows need an ascending order of plain column names."
            )
        return self._combine(
            summaries={name: edge(value, struct(*self.order_by))},
            carried={name: step(name).over(self._across_slices)},
            results={
                name: coalesce(step(value).over(self._within_slice), f"carried.{name}")
            },
        )

    def _combine(
        self,
        summaries: Mapping[str, Column],
        carried: Mapping[str, Column],
        results: Mapping[str, Column],
    ) -> OrderedRows:
        """Aggregate per group and slice, join back the values carried between slices, and compute ``results``."""
        keys = [*self.group_by, SLICE_COLUMN]
        slice_summaries = self.sliced.groupBy(*keys).agg(*alias_columns(summaries))
        carryover = slice_summaries.select(*keys, *alias_columns(carried)).dropna(
            "all", subset=list(carried)
        )
        joined = self.sliced.join(
            carryover.select(*keys, struct(*carried).alias("carried")), keys, "left"
        )
        return replace(
            self, sliced=joined.select(*self.sliced.columns, *alias_columns(results))
        )

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by, SLICE_COLUMN).orderBy(*self.order_by)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by).orderBy(SLICE_COLUMN)
