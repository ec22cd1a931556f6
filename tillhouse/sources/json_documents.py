"""Parse the catalogue's JSON exports and saved inventory API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    struct,
    try_add,
    when,
)

from tillhouse.functions.columns import is_true, sum_where
from tillhouse.functions.documents import (
    parse_json_document,
    json_elements,
    json_fields,
    json_flag,
    json_integer,
    json_text,
)
from tillhouse.functions.parsing import read_number
from tillhouse.sources.feeds import INVENTORY_FEED, PRODUCT_FEED, Feed
from tillhouse.sources.landed import landed_files, write_unpacked_records
from tillhouse.storage.tables import Warehouse


def unpack_product_files(files: DataFrame) -> DataFrame:
    """Parse product records from documents shaped as ``{"products": [...]}`` or a top-level array."""
    return _parse_json_files(files, PRODUCT_FEED, "products")


def unpack_inventory_pages(files: DataFrame) -> DataFrame:
    """Parse responses shaped as ``{"items": [...]}`` or a top-level array. Refetched pages are not deduplicated."""
    return _parse_json_files(files, INVENTORY_FEED, "items", "batch_id")


def _parse_json_files(
    files: DataFrame, feed: Feed, envelope_key: str, *passthrough_columns: str
) -> DataFrame:
    """Explode JSON files into records. Numbers become strings, as in other feeds, so ``7`` and ``"7"`` parse alike."""

    def extract_field(name: str) -> Column:
        return (json_flag if feed.cells[name] == "boolean" else json_text)(
            record[name]
        ).alias(name)

    payload = coalesce(
        json_fields("document", [envelope_key])[envelope_key], "document"
    )
    file_error = (
        when(isnull("body"), "missing")
        .when(isnull("document"), "invalid_json")
        .when(isnull("records"), "unexpected_shape")
    )
    record = col("record")
    return (
        files.withColumn("document", parse_json_document("body"))
        .withColumn("records", json_elements(payload))
        .withColumns(
            {"reason": file_error, "text": when(isnull("records"), col("body"))}
        )
        .select(
            "file_id",
            *passthrough_columns,
            "reason",
            "text",
            posexplode_outer("records").alias("index", "record"),
        )
        .where("index IS NOT NULL OR reason IS NOT NULL")
        .withColumn("record", json_fields("record", feed.cells))
        .select(
            "file_id",
            (col("index") + 1).alias("position"),
            *passthrough_columns,
            *map(extract_field, feed.cells),
            coalesce("reason", when(record.isNull(), "not_an_object")).alias("reason"),
            "text",
        )
    )


def audit_pagination(files: DataFrame) -> DataFrame:
    """Count each poll's failed and repeated responses, and its expected and received records.

    Pages may overlap, so each is exploded into the offsets it covers. Aggregating by poll and offset first also
    avoids skew by distributing a very large poll across all tasks.
    """
    length, offset = col("length"), col("place")
    offset_stats = (
        _parse_page_metadata(files)
        .withColumn("step", explode(sequence(lit(0), greatest(length - 1, lit(0)))))
        .groupBy("batch_id", try_add("start", "step").alias("place"))
        .agg(
            count_if(col("step") == 0).alias("starting_here"),
            bool_or(length > 0).alias("is_covered"),
            F.max("total").alias("total"),
        )
    )
    poll_stats = offset_stats.groupBy("batch_id").agg(
        F.sum("starting_here").alias("responses"),
        sum_where(offset.isNull(), "starting_here").alias("failed"),
        sum_where(offset.isNotNull(), greatest(col("starting_here") - 1, lit(0))).alias(
            "repeated"
        ),
        F.max("total").alias("expected"),
        count_if("is_covered").alias("received"),
    )
    shortfall = col("expected") - col("received")
    missing = when(shortfall < 0, 0).otherwise(shortfall)
    return poll_stats.withColumns(
        {"missing": missing, "complete": is_true(missing == 0)}
    )


def _parse_page_metadata(files: DataFrame) -> DataFrame:
    """Extract each response's ``start``, ``length`` and reported ``total``. All are null if it is not a valid page."""
    array_length = col("bare_length")
    length = col("length")
    has_envelope = length.isNotNull() & isnotnull("total") & isnotnull("start")
    array_page = struct(
        lit(0).alias("start"), array_length.alias("length"), array_length.alias("total")
    )
    page = when(array_length.isNotNull(), array_page).when(
        has_envelope, struct("start", "length", "total")
    )
    documents = files.withColumn("document", parse_json_document("body"))
    responses = documents.withColumn(
        "fields", json_fields("document", ["items", "total", "offset"])
    ).select(
        "batch_id",
        array_size(json_elements("document")).alias("bare_length"),
        array_size(json_elements("fields.items")).alias("length"),
        json_integer(col("fields.total")).alias("total"),
        json_integer(col("fields.offset")).alias("start"),
    )
    return responses.withColumn("page", page).select("batch_id", "page.*")


def read_product_json_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the landed catalogue documents into product records with numeric prices.

    Returns one row per ``file_id`` and array ``position``. A truncated document yields no records.
    """
    parsed_df = unpack_product_files(landed_files(spark, data_dir, PRODUCT_FEED))
    records = write_unpacked_records(
        Warehouse(spark, data_dir, warehouse_dir), PRODUCT_FEED, parsed_df
    )
    return records.withColumns(
        {name: read_number(name) for name in ("cost_price", "retail_price")}
    )


def read_inventory_api_pages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse every page of every saved inventory poll into stock records with numeric counts."""
    parsed_df = unpack_inventory_pages(landed_files(spark, data_dir, INVENTORY_FEED))
    records = write_unpacked_records(
        Warehouse(spark, data_dir, warehouse_dir), INVENTORY_FEED, parsed_df
    )
    return records.withColumns(
        {name: read_number(name) for name in ("quantity_on_hand", "reorder_level")}
    )


def audit_api_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory polls with missing or duplicate pages, to detect truncated stock data.

    Returns one row per poll: ``expected`` is the largest total reported by any page, and ``received`` counts the
    distinct offsets its pages cover. A poll with no valid pages is marked incomplete.
    """
    return audit_pagination(landed_files(spark, data_dir, INVENTORY_FEED))
