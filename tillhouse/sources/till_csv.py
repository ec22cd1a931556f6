"""Read and parse point-of-sale (POS) CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    concat,
    count,
    every,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.frames import Schema, to_ddl, create_empty_df
from tillhouse.functions.text import null_if_empty
from tillhouse.sources.feeds import SALES_FEED
from tillhouse.sources.landed import landed_files, write_unpacked_records
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.tables import Warehouse

EXPORT_SCHEMA = {"seq": "bigint", **SALES_FEED.cells}
REQUIRED_COLUMNS = [
    "sale_id",
    "sale_date",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "updated_at",
]
# RFC 4180: quoted fields may contain commas, line breaks and doubled quotes, and whitespace is part of the field.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Regexes for the same dialect. Possessive quantifiers match fields of any length without backtracking.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
LINE_PATTERN = rf"(?!\r?\n|\z|\A\x{{FEFF}}){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"  # skips empty lines and a byte-order mark


def read_export_folder(
    spark: SparkSession,
    folder: str,
    schema: Schema = EXPORT_SCHEMA,
    splittable: bool = False,
) -> DataFrame:
    """Read CSV exports of any size whose headers match ``schema``. A missing directory yields an empty DataFrame.

    A header mismatch raises an error instead of silently misaligning columns; use ``unpack_sales_files`` for such files.
    Set ``splittable`` only if no field contains a line break. It lets Spark split a file across tasks.
    """
    if not HadoopPath(spark, folder).exists():
        return create_empty_df(spark, schema)
    options = CSV_OPTIONS | {"multiLine": not splittable, "enforceSchema": False}
    return spark.read.schema(to_ddl(schema)).options(**options).csv(folder)


def unpack_sales_files(files: DataFrame) -> DataFrame:
    """Parse CSV files into records using each file's own header. Records with too many fields are marked as rejected.

    Columns may appear in any order. Unknown columns are ignored, missing columns take the feed's default, and empty
    fields become null.
    """
    header = col("header")
    column_indices = struct(
        *((array_position(header, name) - 1).alias(name) for name in SALES_FEED.cells)
    )
    lines_df = (
        files.select(
            "file_id", regexp_extract_all("body", lit(LINE_PATTERN), 0).alias("lines")
        )
        .withColumn("header", _split_csv_line(get("lines", 0)))
        .withColumns({"width": size(header), "places": column_indices})
        .select(
            "*",
            posexplode(F.slice("lines", 2, array_size("lines"))).alias("index", "line"),
        )
        .withColumn("cells", _split_csv_line(col("line")))
    )

    def extract_field(name: str) -> Column:
        column_index = col(f"places.{name}")
        value = null_if_empty(get("cells", column_index.cast("int")))
        return when(column_index < 0, SALES_FEED.defaults.get(name)).otherwise(value)

    has_extra_fields = size("cells") > col("width")
    return lines_df.select(
        "file_id",
        (col("index") + 1).alias("position"),
        *(extract_field(name).alias(name) for name in SALES_FEED.cells),
        when(has_extra_fields, "too_many_cells").alias("reason"),
        when(has_extra_fields, col("line")).alias("text"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Count files by the combination of missing and unexpected columns in their headers."""
    expected_columns = lit(list(SALES_FEED.cells))
    return (
        files.select(
            "received_at", regexp_extract("body", LINE_PATTERN, 0).alias("line")
        )
        .where("line <> ''")
        .withColumn("header", _split_csv_line(col("line")))
        .groupBy(
            array_join(sort_array(array_except(expected_columns, "header")), ",").alias(
                "missing_columns"
            ),
            array_join(sort_array(array_except("header", expected_columns)), ",").alias(
                "extra_columns"
            ),
        )
        .agg(
            count("*").alias("files"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            every(size(array_except(lit(REQUIRED_COLUMNS), "header")) == 0).alias(
                "loadable"
            ),
        )
    )


def _split_csv_line(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = substring(field, 2, length(field) - 2)
        return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
            field
        )

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({FIELD_PATTERN})"), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def read_sales_csv_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse landed POS files into sales records, keeping field values as raw strings.

    Returns one row per ``file_id`` and ``position``. Rejected records count toward ``position``; empty lines do not.
    """
    parsed_df = unpack_sales_files(landed_files(spark, data_dir, SALES_FEED))
    return write_unpacked_records(
        Warehouse(spark, data_dir, warehouse_dir), SALES_FEED, parsed_df
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in landed POS files before default values mask it.

    Returns one row per combination of missing and extra columns. Files missing a required column are not ``loadable``.
    """
    return detect_header_drift(landed_files(spark, data_dir, SALES_FEED))
