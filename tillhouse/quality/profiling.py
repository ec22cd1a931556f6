"""Profile the raw feeds: value distributions, missing values and arrival latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    floor,
    isnotnull,
    length,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.frames import create_local_df, union_all
from tillhouse.functions.columns import alias_columns, sum_where
from tillhouse.functions.parsing import read_date, read_number, read_time
from tillhouse.functions.text import null_if_empty, strip
from tillhouse.functions.times import hours_interval
from tillhouse.sources.feeds import (
    INVENTORY_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    Feed,
    read_feed,
    deduplicate_deliveries,
)

LATE_AFTER_HOURS = 24
SALES_COLUMN_PARSERS = {
    "sale_date": read_date,
    "quantity": read_number,
    "unit_price": read_number,
    "discount": read_number,
    "total_amount": read_number,
    "updated_at": read_time,
}


def parse_sales_records(records: DataFrame) -> DataFrame:
    """Deduplicate and parse POS records, counting each record's non-empty values that fail to parse."""
    columns = {
        name: strip(null_if_empty(name))
        for name in ("sale_id", "store_id", "product_id", "payment_method")
    }
    columns |= {name: parser(name) for name, parser in SALES_COLUMN_PARSERS.items()}
    columns["customer_id"] = null_if_empty("customer_id")
    populated_count = sum(
        SALES_FEED.has(name).cast("int") for name in SALES_COLUMN_PARSERS
    )
    parsed_count = sum(isnotnull(name).cast("int") for name in SALES_COLUMN_PARSERS)
    parsed = deduplicate_deliveries(records, SALES_FEED).select(
        "seq", *alias_columns(columns), populated_count.alias("filled")
    )
    return parsed.select(
        "seq",
        *SALES_FEED.cells,
        (col("filled") - parsed_count).alias("unreadable_cells"),
    )


def profile_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    """Return one profile row per string column. Pre-aggregates so each distinct value is inspected only once."""
    value_counts = (
        records.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_rows = [
        {"column_name": name, "count": 0} for name in columns
    ]  # list every column even on empty input
    value = col("value")
    trimmed = col("trimmed")
    count = col("count")
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value)))
    return (
        value_counts.union(
            create_local_df(
                records.sparkSession, placeholder_rows, dict(value_counts.dtypes)
            )
        )
        .withColumn("trimmed", strip(value))
        .groupBy("column_name")
        .agg(
            sum_where(value.isNull(), count).alias("nulls"),
            sum_where(trimmed == "", count).alias("blanks"),
            sum_where((trimmed != "") & (trimmed != value), count).alias("padded"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.max(when(value.isNull(), 0).otherwise(count)).alias("top_count"),
        )
    )


def is_late() -> Column:
    """Return whether a record arrived more than a day after ``updated_at``, which must already be a timestamp."""
    return col("received_at") > col("updated_at") + hours_interval(LATE_AFTER_HOURS)


def select_arrival_times(records: DataFrame, feed: Feed) -> DataFrame:
    source_name = lit(feed.name).alias("source_name")
    return records.select(
        source_name, feed.version_time.alias("updated_at"), "seq", "received_at"
    )


def summarize_lateness_by_day(arrivals: DataFrame) -> DataFrame:
    """Summarize latency per source and arrival date for distinct records with a parseable timestamp.

    ``behind_earlier_days`` counts records at or below the previous days' high watermark, which a daily incremental
    load would miss. Records timestamped after their arrival (clock skew) are excluded from the watermark.
    """
    updated_at = col("updated_at")
    received_at = col("received_at")
    group_keys = ["source_name", "received_date"]
    prior_days = (
        Window.partitionBy("source_name")
        .orderBy("received_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dated_arrivals = arrivals.withColumn("received_date", to_date(received_at))
    watermarks = (
        dated_arrivals.groupBy(*group_keys)
        .agg(F.max(when(updated_at <= received_at, updated_at)).alias("newest"))
        .select(*group_keys, F.max("newest").over(prior_days).alias("mark"))
    )
    max_lag = F.max(received_at - updated_at).cast("decimal(20,6)")
    return (
        dated_arrivals.distinct()
        .join(
            broadcast(watermarks), group_keys, "left"
        )  # safe to broadcast: one narrow row per source and day
        .groupBy(*group_keys)
        .agg(
            F.count(updated_at).alias("records"),
            count_if(is_late()).alias("over_one_day"),
            count_if(received_at < updated_at).alias("ahead_of_clock"),
            floor(max_lag).cast("bigint").alias("max_lag_seconds"),
            count_if(updated_at <= col("mark")).alias("behind_earlier_days"),
        )
        .where("records > 0")
    )


def parse_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse POS records into typed columns without dropping invalid rows, to preview the input to cleaning.

    Returns one row per ``seq``. Empty and unparseable values are null; all strings except ``customer_id`` are trimmed.
    """
    return parse_sales_records(read_feed(spark, data_dir, SALES_FEED))


def profile_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, whitespace padding, cardinality and the most frequent value of each raw sales column.

    Values are compared exactly as delivered, including duplicate records. Frequency ties resolve to the smallest value.
    """
    return profile_columns(
        read_feed(spark, data_dir, SALES_FEED), list(SALES_FEED.cells)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrivals per feed, to help size the look-back window for incremental loads."""
    feeds = (SALES_FEED, PRODUCT_FEED, INVENTORY_FEED)
    return summarize_lateness_by_day(
        union_all(
            select_arrival_times(read_feed(spark, data_dir, feed), feed)
            for feed in feeds
        )
    )
