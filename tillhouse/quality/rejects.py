"""Data quality counters and quarantine for records rejected during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, stack, when

from tillhouse.cleaning.rules import ALL_RULES, CleaningRules
from tillhouse.cleaning.steps import (
    COUNTERS,
    IS_VALID,
    validate_latest,
    counters,
    version_error,
)
from tillhouse.concurrency import map_concurrently
from tillhouse.frames import union_all
from tillhouse.functions.columns import alias_columns, or_default
from tillhouse.functions.money import to_money
from tillhouse.sources.feeds import read_feed
from tillhouse.storage.tables import Table, Warehouse


def count_outcomes(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one row with the source's counters and its metrics over the cleaned rows. Nothing is written."""
    is_valid = expr(IS_VALID)
    masked_columns = {name: when(is_valid, col(name)) for name in rules.schema}
    return (
        validate_latest(records, rules)
        .withColumns(masked_columns)
        .agg(*alias_columns(counters() | rules.metrics()))
    )


def get_rejected_records(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the raw records that cleaning rejects, each with a ``reason`` and the number of ``copies`` affected.

    The join to the latest versions uses the record id instead of the business key to avoid skew: even a sale that
    was resent millions of times contributes at most one row per join key on either side.
    """
    feed = rules.feed
    distinct_df = records.groupBy(*records.columns).agg(count("*").alias("deliveries"))
    latest_df = validate_latest(records, rules).where("is_version")
    latest_ids = latest_df.select(
        col("record_id").alias(feed.record_id),
        "flaw",
        lit(1).cast("bigint").alias("wins"),
    )
    discard_reason = or_default(version_error(rules, feed.version_time), "superseded")
    # Deduplication keeps one copy of the latest version, which may still be invalid; the other copies are superseded.
    outcomes = stack(lit(2), "flaw", "wins", discard_reason, "losses").alias(
        "reason", "copies"
    )
    return (
        distinct_df.join(
            latest_ids.hint("merge"), feed.record_id, "left"
        )  # both sides are as large as the source
        .withColumn("losses", col("deliveries") - or_default("wins", 0))
        .where("losses > 0 OR flaw IS NOT NULL")
        .select(*records.columns, outcomes)
        .where("reason IS NOT NULL AND copies > 0")
    )


def quarantine_table(rules: CleaningRules) -> Table:
    return Table(f"quarantine_{rules.feed.name}")


def source_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, duplicate and dropped rows per source. ``metric`` is items sold, active products, emails or stock.

    A row counts as a duplicate if another version of its key supersedes it, even if that version is later dropped.
    """

    def summarize_source(rules: CleaningRules) -> DataFrame:
        primary_metric, *volume_metrics = rules.metrics()
        return count_outcomes(read_feed(spark, data_dir, rules.feed), rules).select(
            lit(rules.feed.name).alias("source_name"),
            *COUNTERS,
            col(primary_metric).alias("metric"),
            to_money(volume_metrics[0] if volume_metrics else lit(None)).alias(
                "sales_volume"
            ),
        )

    return union_all(map(summarize_source, ALL_RULES))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each source's rejected records to its ``quarantine_table`` and return their ids and reasons.

    Records are stored in full so they can be fixed and resent. Each gets the first reason that applies:
    missing_field, bad_updated_at, superseded, bad_date or bad_value.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir)

    def quarantine_source(rules: CleaningRules) -> DataFrame:
        rejected_df = get_rejected_records(
            read_feed(spark, data_dir, rules.feed), rules
        )
        return warehouse.replace(quarantine_table(rules), rejected_df).select(
            lit(rules.feed.name).alias("source_name"),
            col(rules.feed.record_id).cast("string").alias("record_id"),
            "reason",
            "copies",
        )

    return union_all(map_concurrently(spark, quarantine_source, ALL_RULES))
