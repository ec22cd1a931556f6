"""Source reader tests using synthetic files, some of them deliberately malformed."""

import csv
import io
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, concat, lit, repeat, spark_partition_id

from tests.comparing import rows_of
from tillhouse.cleaning.rules import SALES
from tillhouse.cleaning.steps import clean_latest
from tillhouse.frames import create_local_df, union_all
from tillhouse.sources import deltas
from tillhouse.sources.checkpoints import save_checkpoints
from tillhouse.sources.feeds import (
    CUSTOMER_FEED,
    INVENTORY_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    filter_changed_since,
    read_feed,
)
from tillhouse.sources.json_documents import audit_pagination, unpack_product_files
from tillhouse.sources.landed import FILE_SCHEMA, unpacked_table
from tillhouse.sources.providers import (
    RetryPolicy,
    SourceUnavailableError,
    bulk_sales_provider,
    crm_provider,
    file_provider,
)
from tillhouse.sources.till_csv import (
    CSV_OPTIONS,
    EXPORT_SCHEMA,
    read_export_folder,
    unpack_sales_files,
)
from tillhouse.storage.outcomes import REJECTED


def write_files(folder, **bodies):
    folder.mkdir()
    for name, body in bodies.items():
        (folder / name).write_bytes(body.encode())
    return str(folder)


def test_each_csv_file_is_parsed_with_its_own_header(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "tills",
        a='\N{BYTE ORDER MARK}sale_id,payment_method,quantity\r\n\r\nT1,"say ""hi"",\r\nok", 2\r\nT2,,1,9\r\nT3',
        b='till,quantity,sale_id,quantity\n7,"",T4,5\n',
        c="",
    )
    records = file_provider(warehouse, folder, SALES_FEED)(None)
    assert rows_of(
        records, "sale_id", "seq.position", "payment_method", "quantity"
    ) == [
        ("T1", 1, 'say "hi",\r\nok', " 2"),
        ("T3", 3, None, None),
        ("T4", 1, "CARD", None),
    ]
    rejected = warehouse.table(unpacked_table(SALES_FEED)).read([REJECTED])
    assert rows_of(rejected, "position", "reason", "text") == [
        (2, "too_many_cells", "T2,,1,9")
    ]


def test_python_csv_writer_output_round_trips(spark):
    rng, files, expected = Random(5), [], []
    for file_id in range(2000):
        records = [
            [
                "".join(rng.choices('a,"\n\r \\é', k=rng.randrange(4)))
                for _ in range(rng.randrange(5))
            ]
            for _ in range(rng.randrange(5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([["store_id", "sale_id", "till"], *records])
        files.append({"file_id": file_id, "body": buffer.getvalue()})
        for position, fields in enumerate(filter(None, records), 1):
            store_id, sale_id = (field or None for field in [*fields, ""][:2])
            expected.append(
                (
                    file_id,
                    position,
                    store_id,
                    sale_id,
                    "too_many_cells" if len(fields) > 3 else None,
                )
            )
    parsed = unpack_sales_files(create_local_df(spark, files, FILE_SCHEMA))
    assert (
        rows_of(parsed, "file_id", "position", "store_id", "sale_id", "reason")
        == expected
    )


def test_long_quoted_field_is_not_truncated(warehouse, tmp_path):
    long_value = 'a "quoted", line\n' * 20_000
    escaped = long_value.replace('"', '""')
    folder = write_files(
        tmp_path / "tills", a=f'sale_id,payment_method\nT1,"{escaped}"\n'
    )
    assert rows_of(
        file_provider(warehouse, folder, SALES_FEED)(None), "payment_method"
    ) == [(long_value,)]


def test_malformed_json_documents_are_quarantined(warehouse, tmp_path):
    folder = write_files(
        tmp_path / "catalogue",
        wrapped='{"products": [{"product_id": "P1", "retail_price": 2.5, "is_active": "false"}, 7]}',
        bare='[{"product_id": "P2", "retail_price": "3", "is_active": 0, "note": 1, "note": 2}]',
        cut='[{"product_id": "P3"}, {"prod',
        trailing='[{"product_id": "P4"}] and more',
        other='{"articles": []}',
    )
    records = file_provider(warehouse, folder, PRODUCT_FEED)(None)
    assert rows_of(records, "product_id", "retail_price", "is_active") == [
        ("P1", "2.5", True),
        ("P2", "3", False),
    ]
    rejected = warehouse.table(unpacked_table(PRODUCT_FEED)).read([REJECTED])
    reasons = [reason for (reason,) in rows_of(rejected, "reason")]
    assert reasons == [
        "invalid_json",
        "invalid_json",
        "not_an_object",
        "unexpected_shape",
    ]


def test_parses_duplicate_keys_and_json_like_strings_with_default_session_config(spark):
    body = r"""{"total": 3, "offset": 0, "items": 1, "items": [1, 2], "products": [
        {"product_id": "A", "product_id": "'Bé\"", "is_active": "0"},
        "{\"product_id\": \"C\"}", {"is_active": ""}]}"""
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    files = create_local_df(
        spark, [{"file_id": 1, "batch_id": 1, "body": body}], FILE_SCHEMA
    )
    records = unpack_product_files(files).where("reason IS NULL")
    assert rows_of(records, "position", "product_id", "is_active") == [
        (1, "'Bé\"", True),
        (3, None, False),
    ]
    assert rows_of(audit_pagination(files), "failed", "received", "missing") == [
        (0, 2, 1)
    ]


def test_parses_json_document_larger_than_128_mib(spark):
    record = concat(
        lit('{"product_id": "P", "note": "'), repeat(lit("x"), 1 << 20), lit('"},')
    )
    body = concat(lit("["), repeat(record, col("id").cast("int")), lit("{}]"))
    files = spark.range(129, 130, numPartitions=1).select(
        col("id").alias("file_id"), body.alias("body")
    )
    assert unpack_product_files(files).where("product_id = 'P'").count() == 129


def test_missing_source_returns_empty_dataframe(spark, warehouse, tmp_path):
    missing_dir = str(tmp_path / "nowhere")
    assert read_feed(spark, missing_dir, SALES_FEED).isEmpty()
    assert read_export_folder(spark, missing_dir).isEmpty()
    assert file_provider(warehouse, missing_dir, INVENTORY_FEED)(None).isEmpty()


def test_export_delta_returns_records_newer_than_checkpoint_unchanged(
    spark, warehouse, tmp_path
):
    timestamps = [
        "2025-05-01T12:00:00",
        "2025-05-01T12:00:00.000001",
        "2025-04-30",
        "soon",
        None,
    ]
    method = ' é, "x"\r\ny\\'
    records = [
        {"seq": seq, "payment_method": method, "updated_at": ts}
        for seq, ts in enumerate(timestamps)
    ]
    folder = str(tmp_path / "exports")
    create_local_df(spark, records, EXPORT_SCHEMA).write.options(**CSV_OPTIONS).csv(
        folder
    )

    assert deltas.read_sales_export_delta(warehouse, folder).count() == len(timestamps)
    save_checkpoints(warehouse, {SALES_FEED.name: datetime(2025, 5, 1, 12)})
    assert rows_of(
        deltas.read_sales_export_delta(warehouse, folder), "seq", "payment_method"
    ) == [(1, method)]


def test_large_export_is_split_across_partitions(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "10k")
    lines = [
        f"T{number},2025-05-02,S1,P1,,1,2.50,0,,cash,2025-05-02"
        for number in range(1000)
    ]
    folder = write_files(
        tmp_path / "bulk", sales="\n".join([",".join(SALES_FEED.cells), *lines])
    )
    records = bulk_sales_provider(spark, folder)(None)
    assert records.select(spark_partition_id()).distinct().count() > 3
    assert clean_latest(records, SALES).count() == len(lines)


def test_source_without_timestamp_column_is_loaded_in_full(spark):
    records = create_local_df(spark, [{"sale_id": "T1"}], {"sale_id": "string"})
    assert filter_changed_since(records, SALES_FEED, datetime(2025, 5, 1)).count() == 1


def test_pagination_has_no_overlaps_or_gaps_at_any_offset(spark, awkward_dir):
    pages = [
        deltas.page_inventory_feed(spark, awkward_dir, None, 250, offset)
        for offset in (0, 250, 500, 750)
    ]
    paged_rows = [
        row for page in pages for row in rows_of(page, "position", "seq", "total")
    ]
    seqs = sorted(
        {
            seq
            for (seq,) in rows_of(read_feed(spark, awkward_dir, INVENTORY_FEED), "seq")
        }
    )
    assert paged_rows == [
        (position, seq, len(seqs)) for position, seq in enumerate(seqs, 1)
    ]


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (2001, 0), (10, -1)])
def test_pagination_rejects_invalid_limit_or_offset(spark, awkward_dir, limit, offset):
    with pytest.raises(ValueError):
        deltas.page_inventory_feed(spark, awkward_dir, limit=limit, offset=offset)


@pytest.mark.parametrize("connections", [1, 7])
def test_every_crm_row_is_read_by_exactly_one_connection(
    spark, awkward_dir, monkeypatch, connections
):
    customers = read_feed(spark, awkward_dir, CUSTOMER_FEED)
    partitions = []

    def fake_jdbc(reader, url, table, properties, predicates=("true",)):
        query = f"WITH customers AS (SELECT *, 1 AS unwanted FROM {{table}}) SELECT * FROM {table}"
        df = spark.sql(query, table=customers)
        partitions[:] = [df.where(predicate) for predicate in predicates]
        return union_all(partitions)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    url = (
        "jdbc:madeup://user:secret@crm.example/crm?password=secret"  # dummy credentials
    )
    provider = crm_provider(spark, url, "customers", connections=connections)
    assert rows_of(provider(None)) == rows_of(customers)
    assert (
        max(partition.count() for partition in partitions)
        <= 3 * customers.count() / connections
    )
    assert provider.origin == "table customers at jdbc:madeup://crm.example/crm"


def test_analysis_exception_is_not_retried(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.sources.providers.sleep", pytest.fail)
    with pytest.raises(AnalysisException):
        RetryPolicy().read("tills", lambda: spark.range(1).select("unknown"))


def test_failing_read_is_attempted_three_times_with_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("tillhouse.sources.providers.sleep", delays.append)

    def make_flaky_job(num_failures):
        errors = [OSError("no answer")] * num_failures

        def job():
            if errors:
                raise errors.pop()
            return "records"

        return job

    assert RetryPolicy().read("tills", make_flaky_job(2)) == "records"
    assert delays == [1.0, 2.0]
    with pytest.raises(SourceUnavailableError, match="tills.*no answer"):
        RetryPolicy().read("tills", make_flaky_job(3))
