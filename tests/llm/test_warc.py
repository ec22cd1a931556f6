import gzip
import io
import random
import re

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_definition, rows_of
from tests.llm.samples import (
    make_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm import warc, warc_records
from tillhouse.llm.warc import WebArchive, archived_pages, coalesce_ranges


def odd_pages():
    rng = random.Random(8)
    # Synthetic adversarial inputs for the parser: a payload that mimics a WARC record and a URL that mimics a header.
    bodies = [
        None,
        "",
        "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(rng, 400_000),
        *["hot"] * 1200,
    ]
    bodies += [generate_text(rng, 200) for _ in range(60)] * 2
    urls = [None, "", "http://a.example/\r\nWARC-Type: revisit", "http://é.example/a b"]
    return [
        (page_id - 5, urls[page_id % 4], body) for page_id, body in enumerate(bodies)
    ]


def test_pages_round_trip_with_full_and_filtered_index(
    spark, tmp_path, many_partitions
):
    pages = make_df(
        spark,
        "pages",
        [*odd_pages(), odd_pages()[-1], (None, None, "hot"), (None, None, "no id")],
    )
    archive = WebArchive.write(
        with_conflicting_columns(pages), str(tmp_path / "a crawl"), file_bytes=20_000
    )
    pages = pages.fillna({"html": ""})
    assert rows_of(archive.pages(archive.index)) == rows_of(pages)
    assert rows_of(archive.pages(archive.index.where("page_id % 7 = 0"))) == rows_of(
        pages.where("page_id % 7 = 0")
    )


def test_index_ranges_cover_files_and_point_to_valid_warc_records(spark, tmp_path):
    pages = [
        (1, "http://a.example/", "same"),
        (2, "http://b.example/", "same"),
        (3, None, "ab"),
        (4, None, "ab"),
    ]
    index = WebArchive.write(
        make_df(spark, "pages", pages), str(tmp_path), min_revisit_bytes=3
    ).index
    assert rows_of(index, "page_id", "refers_to") == [
        (1, 2),
        (2, None),
        (3, None),
        (4, None),
    ]
    files = {file.name: file.read_bytes() for file in (tmp_path / "archives").iterdir()}
    entries = index.orderBy("page_id").collect()
    records = [
        gzip.decompress(files[entry.file][entry.offset :][: entry.length])
        for entry in entries
    ]
    assert sum(map(len, files.values())) == sum(entry.length for entry in entries)
    assert (
        records[0].startswith(b"WARC/1.1\r\nWARC-Type: revisit\r\n")
        and b"same" not in records[0]
    )
    assert b"WARC-Refers-To-Target-URI: http://b.example/\r\n" in records[0]
    assert records[1].endswith(b"Content-Length: 4\r\n\r\nsame\r\n\r\n")
    assert (
        len({re.search(rb"WARC-Record-ID: (.*)", record)[1] for record in records}) == 4
    )


def test_write_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    write_files = warc._write_files

    def fail_first_attempt(batches, **options):
        yield from write_files(batches, **options)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    monkeypatch.setattr(warc, "_write_files", fail_first_attempt)
    pages = make_df(
        spark, "pages", [(page_id, None, f"page {page_id}") for page_id in range(40)]
    )
    archive = WebArchive.write(pages, str(tmp_path), file_bytes=500)
    assert rows_of(archive.pages(archive.index)) == rows_of(pages)
    assert {(file.name,) for file in (tmp_path / "archives").iterdir()} == set(
        rows_of(archive.index, "file")
    )


def test_external_warc_files_are_indexed_and_readable_by_url(spark, tmp_path):
    def make_record(record_type, url, payload, **extra_headers):
        block = warc_records.build_http_header(len(payload)) + payload
        return warc_records.encode(
            {"WARC-Type": record_type, "WARC-Target-URI": url, **extra_headers}, block
        )

    long_text = generate_text(random.Random(1), 100_000)
    digest_header = {
        "WARC-Payload-Digest": f"sha1:{warc_records.payload_digest(long_text.encode())}"
    }
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "a b.warc.gz").write_bytes(
        make_record("request", "a", b"")
        + make_record("response", "a", long_text.encode())
        + make_record("response", "b", b"short")
    )
    (tmp_path / "archives" / "c.warc.gz").write_bytes(
        make_record("revisit", "c", b"", **digest_header)
    )

    archive = WebArchive.adopt(spark, str(tmp_path))
    assert rows_of(archive.index, "url", "record_type") == [
        ("a", "response"),
        ("b", "response"),
        ("c", "revisit"),
    ]
    assert rows_of(archive.pages(archive.index.where("url > 'a'")), "url", "html") == [
        ("b", "short"),
        ("c", long_text),
    ]


def test_scan_rejects_truncated_file():
    with pytest.raises(ValueError, match="cut off"):
        list(
            warc_records.scan_records(
                io.BytesIO(warc_records.encode({}, b"made-up block")[:-3])
            )
        )


def test_read_fails_on_digest_mismatch(spark, tmp_path):
    archive = WebArchive.write(
        make_df(spark, "pages", [(1, None, "page")]), str(tmp_path)
    )
    with pytest.raises(PythonException, match="does not have its digest"):
        archive.records(archive.index.withColumn("digest", lit("OTHER"))).collect()


def test_coalesces_byte_ranges_within_max_gap():
    entries = [{"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 41, 100)]
    assert [len(group) for group in coalesce_ranges(entries, max_gap=5)] == [3, 2, 1]


@pytest.mark.parametrize("pages", [list, odd_pages])
def test_report_matches_sql_definition_on_edge_cases(spark, tmp_path, pages):
    data_dir = write_tables(tmp_path, pages=pages())
    assert_matches_definition(
        archived_pages(spark, data_dir), data_dir, "archived_pages"
    )


def test_report_matches_sql_definition(spark, typical_dir):
    assert_matches_definition(
        archived_pages(spark, typical_dir), typical_dir, "archived_pages"
    )
