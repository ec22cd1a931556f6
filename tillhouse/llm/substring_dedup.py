"""Exact substring deduplication (Lee et al., 2022) using suffix arrays and longest previous factors (LPF).

A *window* is the first ``min_bytes`` bytes of a suffix. If its longest previous factor covers it, the window is marked
``LATER`` and its earlier match ``COPIED``. A single suffix array would be many times the size of the corpus, so the
suffixes are partitioned into buckets that colocate identical windows:

1. A window's *anchor* is its minimizer, the minimum hash of its k-grams. Adjacent windows usually share an anchor and
   are shuffled together as one *segment* of text. Windows whose anchor occurs only once are unique and are pruned.
2. Each task builds the suffix array and LPF array for its anchors' segments, one megabyte at a time.
3. Anchors with more text than that are split into slices, so a window's first occurrence within a slice is still
   *pending* (open). Step 1 is repeated on the pending windows with k-grams close to the window length, which prunes
   most of them. The rest are grouped by SHA-256, with at most one from each slice in a group, to find the globally
   first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    inline_outer,
    lag,
    lead,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from tillhouse.frames import spread
from tillhouse.llm.batches import expand_counts, rebatch_by_group
from tillhouse.llm.corpus import document_key, read_table, text_or_empty
from tillhouse.llm.expressions import indices
from tillhouse.llm.joins import salted_join
from tillhouse.llm.minimizers import Minimizers
from tillhouse.llm.spans import merge_spans, spans_or_empty, total_length
from tillhouse.llm.suffix_arrays import longest_previous_factors
from tillhouse.storage.scratch import (
    materialize,
    materialize_with_metrics,
    released_shuffles,
)

SHORT_GRAM, LONG_GRAM = 0.25, 0.96  # k-gram lengths as fractions of the window length
SLICE_BYTES = 1 << 20
SEGMENT_BATCH_SIZE = 256
SLICE_KEY = ("anchor", "slice")
UNIQUE, COPIED, LATER = range(
    3
)  # Duplicate status of a window, stored in the verdict column


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove duplicate substrings, returning each row's ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also occurs earlier:
    in a document with a smaller id, or at an earlier (possibly overlapping) offset in the same document. If
    ``keep_first`` is false, all occurrences are removed. Matches never cross document boundaries. ``kept`` is binary,
    since a span boundary may fall inside a multi-byte character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the same id and text
    count as one document and get the same result. Null ids sort last, other columns are ignored, and empty input gives
    empty output. Long texts are processed in chunks, so memory use beyond the text itself is bounded.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte.")
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    with released_shuffles(documents.sparkSession):
        classified = _classify_windows(
            _find_candidate_segments(texts, min_bytes, SHORT_GRAM), min_bytes
        )
        classified, metrics = materialize_with_metrics(
            classified, open_runs=count("bytes")
        )
    windows = classified.drop("bytes")
    if metrics["open_runs"]:
        windows = windows.union(
            _resolve_pending_windows(classified.where("bytes IS NOT NULL"), min_bytes)
        )
    duplicates = windows.where(col("verdict") >= (LATER if keep_first else COPIED))
    spans = spans_or_empty()
    return texts.join(merge_spans(duplicates), "key", "left").select(
        "key.doc_id",
        octet_length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(col("bytes"), spans).alias("kept"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings, and return per-document statistics and checksums."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, kgram_fraction: float
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their ``bytes`` and assigned ``slice``."""

    def segment_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        minimizers = Minimizers(min_bytes, math.ceil(kgram_fraction * min_bytes))
        return map(minimizers.segments, batches)

    segment_udf = arrow_udf(segment_batches, f"array<{Minimizers.SEGMENT}>")
    segments = materialize(
        texts.select("key", inline_outer(segment_udf("bytes"))).where(
            "anchor IS NOT NULL"
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("uses"),
        ceil(F.sum("length") / SLICE_BYTES).cast("int").alias("slices"),
    )
    candidates = salted_join(
        segments, anchor_stats.where("uses > 1"), "anchor", spread_by="key", how="inner"
    )
    candidates_by_doc = candidates.groupBy("key").agg(
        collect_set(struct("anchor", "slices", "start", "length")).alias("wanted")
    )

    def add_segment_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes", substring("bytes", segment["start"] + 1, segment["length"])
        )

    extracted = texts.join(candidates_by_doc, "key").select(
        "key", inline(transform("wanted", add_segment_bytes))
    )
    return extracted.withColumn("slice", pmod(F.hash("key", "start"), "slices")).drop(
        "length"
    )


def _classify_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return byte ranges (``key``, ``start``, ``end``) of windows with the same ``verdict``, plus ``bytes`` if pending."""
    slices = spread(segments, *SLICE_KEY).sortWithinPartitions(*SLICE_KEY)
    schema = f"{segments.select('key').schema.toDDL()}, start int, end int, verdict byte, bytes binary"
    return slices.mapInArrow(partial(_classify_slices, min_bytes=min_bytes), schema)


def _resolve_pending_windows(open_runs: DataFrame, min_bytes: int) -> DataFrame:
    """Classify pending windows by checking for duplicates in other slices."""
    runs = open_runs.select(struct("key", "start").alias("key"), "bytes")
    offsets = explode(indices(octet_length("bytes") - min_bytes + 1))
    windows = _find_candidate_segments(runs, min_bytes, LONG_GRAM).withColumn(
        "step", offsets
    )
    windows = windows.select(
        "key.key",
        (col("key.start") + col("start") + col("step")).alias("start"),
        unhex(sha2(substring("bytes", col("step") + 1, min_bytes), 256)).alias(
            "digest"
        ),
    )
    by_digest = Window.partitionBy("digest").orderBy(
        asc_nulls_last("key.doc_id"), "key.version", "start"
    )
    has_earlier, has_later = (
        window_fn("start").over(by_digest).isNotNull() for window_fn in (lag, lead)
    )
    status = when(has_earlier, LATER).when(has_later, COPIED).otherwise(UNIQUE)
    return windows.select(
        "key", "start", (col("start") + min_bytes).alias("end"), status.alias("verdict")
    )


def _classify_slices(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Classify windows in batches of complete slices. Identical segments are suffix-sorted only once."""
    for table in rebatch_by_group(batches, SLICE_KEY, SEGMENT_BATCH_SIZE):
        segments = _sort_and_deduplicate_segments(table)
        content_ids = (
            segments["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        _, first_rows, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        duplicate_rows = np.setdiff1d(np.arange(segments.num_rows), first_rows)
        sizes = pc.binary_length(segments["bytes"]).to_numpy()
        yield _to_document_ranges(
            segments,
            duplicate_rows,
            0,
            sizes[duplicate_rows],
            np.full(len(duplicate_rows), LATER),
        )
        yield _classify_distinct_segments(
            segments.take(first_rows), is_copied=counts > 1, min_bytes=min_bytes
        )


def _classify_distinct_segments(
    segments: pa.Table, is_copied: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Suffix-sort distinct segments, and return each run of duplicate or pending windows."""
    text = b"".join(segments["bytes"].to_pylist())
    sizes = pc.binary_length(segments["bytes"]).to_numpy()
    segment_ids, offsets = expand_counts(sizes - min_bytes + 1)
    suffix_starts = (np.cumsum(sizes) - sizes)[segment_ids] + offsets
    match_lengths, match_indices = longest_previous_factors(
        np.frombuffer(text, np.uint8), suffix_starts, min_bytes
    )
    statuses = np.where(is_copied[segment_ids], COPIED, UNIQUE)
    statuses[match_indices[match_lengths == min_bytes]] = COPIED
    statuses[match_lengths == min_bytes] = LATER

    run_starts = np.flatnonzero((offsets == 0) | (statuses != np.roll(statuses, 1)))
    rows = segment_ids[run_starts]
    start = offsets[run_starts]
    status = statuses[run_starts]
    length = np.diff(run_starts, append=len(statuses)) + min_bytes - 1
    is_pending = (segments["slices"].to_numpy()[rows] > 1) & (status != LATER)
    pending_bytes = [
        text[pos : pos + size] or None
        for pos, size in zip(
            suffix_starts[run_starts], length * is_pending, strict=True
        )
    ]
    return _to_document_ranges(
        segments, rows, start, start + length, status, pending_bytes
    ).filter(is_pending | (status != UNIQUE))


def _sort_and_deduplicate_segments(segments: pa.Table) -> pa.Table:
    """Sort and deduplicate segments by document key and offset, so a duplicated input row does not match itself."""
    positions = pa.table(
        [*segments["key"].flatten(), segments["start"]], ["doc_id", "version", "start"]
    )
    indexed = positions.append_column("row", pa.array(np.arange(positions.num_rows)))
    distinct = indexed.group_by(positions.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    return segments.take(
        distinct.sort_by([(name, "ascending") for name in positions.column_names])[
            "row_min"
        ]
    )


def _to_document_ranges(
    segments: pa.Table,
    rows: np.ndarray,
    start: np.ndarray | int,
    end: np.ndarray,
    statuses: np.ndarray,
    pending_bytes: list[bytes | None] | None = None,
) -> pa.RecordBatch:
    """Convert segment-relative ranges for the given ``rows`` to document-relative ranges."""
    segment_starts = segments["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "key": segments["key"].combine_chunks().take(rows),
            "start": pa.array(segment_starts + start, pa.int32()),
            "end": pa.array(segment_starts + end, pa.int32()),
            "verdict": pa.array(statuses, pa.int8()),
            "bytes": pa.array(pending_bytes or [None] * len(rows), pa.binary()),
        }
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. The round trip through string is lossless and enables ``array_join``."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], octet_length(text))
    substrings = zip_with(
        starts,
        ends,
        lambda start, end: substring(text, start + 1, end - start).cast("string"),
    )
    return array_join(substrings, "").cast("binary")
