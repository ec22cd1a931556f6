"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code fuzzy hashing.

Each fingerprint is split into three segments. By the pigeonhole principle, two fingerprints within Hamming distance 4
have two segments that differ by at most two bits in total; within distance 2, the third segment is also equal. On those
two segments, both fingerprints are at most one bit flip from a common midpoint. A fingerprint's LSH keys are therefore
the codeword indices of every pair of its segments, both unchanged and with any single bit flipped. This gives about 29
keys, and near duplicates are guaranteed to share at least one. Candidate pairs are found by joining on the keys and
then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lower,
    lpad,
    pmod,
    struct,
)

from tillhouse.frames import spread
from tillhouse.llm.batches import group_start_mask, union_pairs, rebatch_by_group
from tillhouse.llm.corpus import document_key, read_table, text_or_empty
from tillhouse.llm.expressions import indices
from tillhouse.llm.golay import INDEX_BITS, nearby_indices
from tillhouse.llm.joins import salted_join
from tillhouse.operators.components import connected_components
from tillhouse.storage.scratch import materialize

SHINGLE_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (bit offset, width)
MAX_HAMMING_DISTANCE = 4
SHINGLE_BATCH_SIZE = 1 << 15
CHUNK_ROWS = 128
ROW_BATCH_SIZE = 10_000
TILE_KEY = ("bucket", "lower_chunk", "upper_chunk")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace, and only A-Z is lower-cased. Repeated shingles count once per occurrence. A
    text with fewer than ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    return arrow_udf(simhash_batch, "long")(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and ``fingerprint``, with its group's canonical document key as ``first``.

    Two documents match if their fingerprints differ in at most ``max_distance`` bits, and groups are the connected
    components of those matches. The canonical document has the smallest id, with nulls last. Null and empty texts are
    duplicates of each other. Duplicate rows are preserved, other columns are ignored, and empty input gives empty
    output. Fingerprints are deduplicated before matching, so a group of exact duplicates can be arbitrarily large.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"Shingles need a word, and the distance must be from 0 to {MAX_HAMMING_DISTANCE}."
        )
    hashed = materialize(
        documents.select(
            document_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("uses")
        )
    )

    components = connected_components(
        _build_edges(fingerprints.select("fingerprint"), max_distance)
    )
    clustered = fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_keys = clustered.groupBy("component").agg(
        F.min("first")["key"].alias("first"), count("*").alias("uses")
    )
    groups = salted_join(
        clustered.drop("first"), canonical_keys, "component", spread_by="fingerprint"
    ).drop("component")
    return salted_join(hashed, groups, "fingerprint", spread_by="key").select(
        "key", "key.doc_id", "fingerprint", "first"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per canonical document from ``find_near_duplicate_groups``, preserving all columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_keys = materialize(
        groups.where("key = first").groupBy("key").agg(count("*").alias("copies"))
    )
    keyed_docs = documents.select(
        document_key().alias("key"), struct("*").alias("document")
    )
    if not canonical_keys.where("copies > 1").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["key"])
    return keyed_docs.join(canonical_keys.hint("merge"), "key", "left_semi").select(
        "document.*"
    )  # Both sides scale with the corpus


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def compute_lsh_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of LSH keys and fingerprints. Fingerprints within ``max_distance`` bits share a key."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    codeword_indices = [nearby_indices(segment) for segment in segments]
    keys, key_fingerprints = [], []
    for i, segment in enumerate(segments):
        high_bits = codeword_indices[i - 1] << INDEX_BITS
        low_bits = codeword_indices[i - 2]
        pairs = np.hstack(
            [high_bits | low_bits[:, :1], high_bits[:, :1] | low_bits[:, 1:]]
        )
        keep_mask = pairs != pairs[:, :1]
        keep_mask[:, 0] = True
        exact_match_bits = (
            segment if max_distance < len(SEGMENTS) else np.zeros_like(segment)
        )
        keys.append(
            ((exact_match_bits * len(SEGMENTS) + i)[:, None] << 2 * INDEX_BITS | pairs)[
                keep_mask
            ]
        )
        key_fingerprints.append(np.repeat(fingerprints, keep_mask.sum(axis=1)))
    return np.concatenate(keys), np.concatenate(key_fingerprints)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _build_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``a``, ``b``) over distinct fingerprints that preserve the match graph's connected components.

    To handle skew, large buckets are split into chunks, and each pair of chunks (a tile) is processed independently.
    """

    def generate_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(compute_lsh_keys(batch[0].to_numpy(), max_distance)),
                ["bucket", "fingerprint"],
            )

    lsh_keys = spread(fingerprints, "fingerprint").mapInArrow(
        generate_keys, "bucket long, fingerprint long"
    )
    shared_buckets = (
        lsh_keys.groupBy("bucket").agg(count("*").alias("uses")).where("uses > 1")
    )
    shared_buckets = shared_buckets.withColumn(
        "chunks", ceil(col("uses") / CHUNK_ROWS).cast("int")
    )
    candidates = salted_join(
        lsh_keys, shared_buckets, "bucket", spread_by="fingerprint", how="inner"
    )
    chunk_id = pmod(F.hash("fingerprint"), "chunks")
    tiles = candidates.withColumn("other", explode(indices(col("chunks")))).select(
        "bucket",
        least(chunk_id, "other").alias("lower_chunk"),
        greatest(chunk_id, "other").alias("upper_chunk"),
        "fingerprint",
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return (
        spread(tiles, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(verify, "a long, b long")
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's fingerprints pairwise, and yield a spanning forest of the pairs within ``max_distance``."""
    for tiles in rebatch_by_group(batches, TILE_KEY, ROW_BATCH_SIZE):
        fingerprints = tiles["fingerprint"].to_numpy()
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        is_boundary = np.append(group_start_mask(tiles, TILE_KEY), True)
        left = right = np.arange(tiles.num_rows)
        while (same_tile := ~is_boundary[right + 1]).any():
            left = left[same_tile]
            right = right[same_tile] + 1
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            union_pairs(roots, node_ids[left[is_match]], node_ids[right[is_match]])
        has_parent = nodes[roots] != nodes
        yield pa.record_batch([nodes[roots][has_parent], nodes[has_parent]], ["a", "b"])
