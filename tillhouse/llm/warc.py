"""Indexed web archives that support random access to records without a full scan.

A folder holds ``archives/*.warc.gz`` and a Parquet ``index`` with each record's file, offset, length, URL and digest.
To read records, filter the index. The selected byte ranges are sorted, and nearby ranges are coalesced into one request.

Spark cannot read byte ranges, so tasks open the archives through ``pyarrow.fs``, which supports local and mounted
filesystems, HDFS and the common object stores.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    unhex,
)

from tillhouse.frames import spread
from tillhouse.llm import warc_records
from tillhouse.llm.corpus import read_table
from tillhouse.llm.joins import salted_join
from tillhouse.storage.files import HadoopPath
from tillhouse.storage.scratch import materialize, create_scratch_dir

Entry = Mapping[str, Any]

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID, REFERS_TO_PAGE_ID = "Page-ID", "Refers-To-Page-ID"  # WARC extension fields

RECORD_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("digest", pa.string()),
]
INDEX_ARROW_SCHEMA = pa.schema(
    [
        *RECORD_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_ARROW_SCHEMA = pa.schema([*RECORD_FIELDS, ("payload", pa.binary())])
RECORD_DDL = (
    "page_id long, url string, record_type string, refers_to long, digest string"
)
INDEX_DDL = f"{RECORD_DDL}, file string, offset long, length long"


@dataclass(frozen=True)
class WebArchive:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        *,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
        captured_at: datetime | None = None,
    ) -> WebArchive:
        """Archive each page (``page_id``, ``url``, ``html``). Fails if the folder already has an index.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored as a
        response, and the others as revisits of it. A null ``html`` becomes an empty payload, a null id sorts lowest,
        and a null URL stays null in the index. Duplicate rows produce separate records of the same type. Other columns
        are ignored, and empty input produces an empty index.

        Each completed file is renamed to its content hash, so task retries are idempotent.
        The index is written last, and only the files it references are part of the archive.
        """
        payload = coalesce("html", lit("")).cast("binary")
        content_hash = unhex(sha2(payload, 256)).alias("content")
        captures = pages.select(
            col("page_id").cast("long"), "url", payload.alias("payload"), content_hash
        )
        groups = captures.where(octet_length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        originals = groups.agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("uses")
        )
        with_originals = salted_join(
            captures, originals.where("uses > 1"), "content", spread_by="page_id"
        )

        archive = cls(pages.sparkSession, folder)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_partition = partial(
            _write_files, folder=archive._archives, file_bytes=file_bytes, date=date
        )
        sorted_captures = with_originals.sortWithinPartitions(
            "page_id", "url", "content"
        ).drop("content")
        sorted_captures.mapInArrow(write_partition, INDEX_DDL).write.parquet(
            f"{folder}/index"
        )
        return archive

    @classmethod
    def adopt(cls, spark: SparkSession, folder: str) -> WebArchive:
        """Index the responses and revisits in existing WARC files in ``<folder>/archives``, streaming each file once.

        The job fails if a file is truncated or is not compressed per record.
        """
        archive = cls(spark, folder)
        files = spark.read.format("binaryFile").load(
            f"{folder}/archives", pathGlobFilter="*.warc.gz"
        )
        file_names = files.select(substring_index("path", "/", -1).alias("file"))
        index = file_names.mapInArrow(
            partial(_index_files, folder=archive._archives), INDEX_DDL
        )
        index.write.parquet(f"{folder}/index")
        return archive

    @property
    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def records(
        self,
        index_rows: DataFrame,
        *,
        max_gap: int = 64 << 10,
        read_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Read the records for the given index rows, including ``payload``, which is empty for revisits.

        Records that start in the same ``read_bytes`` block of a file go to one task, and those at most ``max_gap``
        bytes apart are fetched together. The job fails if a record's digest does not match the index.
        """
        block_id = floor(col("offset") / read_bytes).alias("stretch")
        ranges = spread(
            index_rows.select("url", "digest", "file", "offset", "length", block_id),
            "file",
            "stretch",
        )
        read_partition = partial(_read_ranges, folder=self._archives, max_gap=max_gap)
        return ranges.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, f"{RECORD_DDL}, payload binary"
        )

    def pages(self, index_rows: DataFrame) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` for the given index rows, resolving revisits to their responses."""
        source_key = struct(
            coalesce("refers_to", "page_id").alias("page_id"), "digest"
        ).alias("source")
        requested = index_rows.select("page_id", "url", source_key)
        ref_counts = requested.groupBy("source").agg(count("*").alias("uses"))
        responses = self.index.where(col("record_type") == RESPONSE).select(
            "*", source_key
        )
        referenced = responses.dropDuplicates(["source"]).join(
            ref_counts, "source", "left_semi"
        )
        payloads = self.records(referenced).select(
            source_key, col("payload").cast("string").alias("html")
        )
        return salted_join(
            requested,
            payloads.join(ref_counts, "source"),
            "source",
            spread_by="page_id",
        ).drop("source")

    @property
    def _archives(self) -> str:
        return HadoopPath(self.spark, f"{self.folder}/archives").absolute()


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, then read back each page's record metadata, payload size and payload digest."""
    archive = WebArchive.write(
        read_table(spark, data_dir, "pages"),
        folder or create_scratch_dir(spark, "warc"),
    )
    with_sizes = archive.records(archive.index).withColumn(
        "bytes", octet_length("payload").cast("long")
    )
    records = materialize(with_sizes.drop("payload", "url"))
    payload_stats = records.groupBy("digest").agg(
        F.max("bytes").alias("full_bytes"), count("*").alias("uses")
    )
    return salted_join(
        records, payload_stats.where("uses > 1"), "digest", spread_by="page_id"
    ).select(
        "page_id",
        coalesce("full_bytes", "bytes").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def coalesce_ranges(entries: Iterable[Entry], max_gap: int) -> Iterator[list[Entry]]:
    """Group offset-sorted index entries, starting a new group at each gap larger than ``max_gap`` bytes."""
    group: list[Entry] = []
    for entry in entries:
        if (
            group
            and entry["offset"] > group[-1]["offset"] + group[-1]["length"] + max_gap
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[Entry]:
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(
        "file:"
    ):  # Hadoop leaves local paths unescaped, so this may not be a valid URI
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    pages = _iter_rows(batches)
    for first_page in pages:
        filesystem.create_dir(path)
        temp_path, entries, file_hash = (
            f"{path}/.{uuid.uuid4().hex}.pending",
            [],
            hashlib.sha1(),
        )
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for page in chain([first_page], pages):
                entry, member = _build_record(
                    page,
                    date,
                    unique=f"{file_hash.hexdigest()} {page['page_id']} {page['url']}",
                )
                entries.append(
                    {**entry, "offset": stream.tell(), "length": len(member)}
                )
                stream.write(member)
                file_hash.update(member)
                if stream.tell() >= file_bytes:
                    break
        file_name = f"{file_hash.hexdigest()}.warc.gz"
        filesystem.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [{**entry, "file": file_name} for entry in entries], INDEX_ARROW_SCHEMA
        )


def _build_record(page: Entry, date: str, unique: str) -> tuple[Entry, bytes]:
    """Build a page's index entry and record. The record id derives from ``unique``, so it is stable across retries."""
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    digest = warc_records.payload_digest(payload)
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {unique}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": warc_records.HTTP_RESPONSE_CONTENT_TYPE,
    }
    if page["page_id"] is not None:
        fields[PAGE_ID] = page["page_id"]
    if is_revisit:
        fields["WARC-Profile"] = warc_records.IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To-Target-URI"] = warc_records.encode_target_uri(
            original["url"]
        )
        fields["WARC-Refers-To-Date"] = date
        fields[REFERS_TO_PAGE_ID] = original["page_id"]
    block = warc_records.build_http_header(len(payload)) + (
        b"" if is_revisit else payload
    )
    return _build_record_metadata(fields, payload, page["url"]), warc_records.encode(
        fields, block
    )


def _build_record_metadata(fields: Entry, payload: bytes, url: str | None) -> Entry:
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    digest = fields.get("WARC-Payload-Digest", "").removeprefix(
        "sha1:"
    ) or warc_records.payload_digest(payload)
    return dict(
        page_id=page_id,
        url=url,
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        digest=digest,
    )


def _index_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for row in _iter_rows(batches):
        with filesystem.open_input_stream(
            f"{path}/{row['file']}", compression=None, buffer_size=1 << 22
        ) as stream:
            entries = [
                dict(
                    _build_record_metadata(
                        fields, payload, fields.get("WARC-Target-URI")
                    ),
                    **row,
                    offset=offset,
                    length=length,
                )
                for offset, length, fields, payload in warc_records.scan_records(stream)
                if fields["WARC-Type"] in (RESPONSE, REVISIT)
            ]
        yield pa.RecordBatch.from_pylist(entries, INDEX_ARROW_SCHEMA)


def _read_ranges(
    batches: Iterable[pa.RecordBatch], folder: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for (file_name, _), entries in groupby(
        _iter_rows(batches), itemgetter("file", "stretch")
    ):
        with filesystem.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_ranges(entries, max_gap):
                start = group[0]["offset"]
                buffer = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                yield pa.RecordBatch.from_pylist(
                    [_parse_and_verify_record(entry, buffer, start) for entry in group],
                    RECORD_ARROW_SCHEMA,
                )


def _parse_and_verify_record(entry: Entry, buffer: bytes, buffer_offset: int) -> Entry:
    start = entry["offset"] - buffer_offset
    fields, payload = warc_records.decode(buffer[start : start + entry["length"]])
    record = _build_record_metadata(fields, payload, entry["url"])
    digest = (
        record["digest"]
        if record["record_type"] == REVISIT
        else warc_records.payload_digest(payload)
    )
    if digest != entry["digest"]:
        raise ValueError(
            f"The record at byte {entry['offset']} of {entry['file']} does not have its digest."
        )
    return {**record, "payload": payload}
