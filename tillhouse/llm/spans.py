"""Half-open ranges of words or bytes within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

SPANS_TYPE = "array<struct<start:int,end:int>>"


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) ranges into a sorted ``spans`` array per document ``key``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_boundaries = ranges.withColumn(
        "opens", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    with_span_start = with_boundaries.select(
        "key", F.max("opens").over(window).alias("start"), "end"
    )
    merged = with_span_start.groupBy("key", "start").agg(F.max("end").alias("end"))
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def spans_or_empty() -> Column:
    """Return the ``spans`` column, replacing nulls from an outer join with an empty array."""
    return coalesce("spans", array().cast(SPANS_TYPE))


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda acc, span: acc + (span["end"] - span["start"]),
    )
