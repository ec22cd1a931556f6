"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by the minimum word k-gram hash in each sliding window. Identical
windows have the same fingerprint, so joining on it finds every shared span of the window's length, at about 0.25 rows
per word. Each match is then extended to the full windows that selected it, which are verified by exact comparison.
Each fingerprint row includes the text of its windows, so the documents are scanned once and never shuffled.

Spark interprets higher-order array functions but generates code for row-level expressions. Texts are therefore split
into short overlapping blocks, each word is hashed once, and windows are exploded into rows only for the winnowing step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    document_key,
    filter_documents_by_key,
    read_table,
    text_or_empty,
)
from tillhouse.llm.expressions import ascii_lower, indices
from tillhouse.llm.spans import merge_spans, spans_or_empty, total_length
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Matches the separators between words. A word is a run of digits, lowercase letters and non-ASCII characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

WINDOWS_PER_BLOCK = 256
BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64
NUM_SALTS = 64


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least ``1 / hit_one_in`` of its words are covered by benchmark windows."""

    window_words: int = 13
    gram_words: int = 6
    hit_one_in: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                "A k-gram needs at least one word, and no more than a window has."
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns ``key``, ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

    A window is ``rule.window_words`` consecutive words of a benchmark item (``item_id``, ``text``); a shorter item is a
    single window. ``spans`` holds the zero-based ranges of document words covered by matching windows, and ``item_ids``
    lists the items that contain those windows.

    Null and empty texts have no words and never match. Items with a null id still count toward matches but are omitted
    from ``item_ids``. Rows are deduplicated by id and text, other columns are ignored, and an empty benchmark produces
    no matches. Time and memory per document are linear in its length.
    """
    windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, rule), reaches=collect_set("reach")
    )
    seeds = materialize(
        _find_seeds(
            documents, windows, sorted(metrics["reaches"]) or [rule.window_words], rule
        )
    )
    matches = materialize(_extend_seeds(seeds, windows, rule))

    window_items = windows.select("window", "item_id").distinct()
    matched_items = _join_benchmark(
        matches, window_items, "window", octet_length("window")
    )
    items = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = merge_spans(matches).join(items, "key")
    n_hit = total_length(spans_or_empty())
    word_counts = seeds.select("key", "n_words").distinct()
    return word_counts.join(hits, "key", "left").select(
        "key",
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans_or_empty().alias("spans"),
        coalesce("item_ids", array().cast(items.schema["item_ids"].dataType)).alias(
            "item_ids"
        ),
        ((n_hit > 0) & (n_hit * rule.hit_one_in >= col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated_keys = (
        find_contamination(documents, benchmark, rule)
        .where("contaminated")
        .select("key")
    )
    return filter_documents_by_key(
        documents, materialize(contaminated_keys), "left_anti"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _tokenize() -> Column:
    return array_remove(split(ascii_lower(text_or_empty()), WORD_SEPARATOR_PATTERN), "")


def _ngram_text(
    words: Column, start: Column, length: Column, rule: ContaminationRule
) -> Column:
    return concat_ws(
        " ",
        *(
            when(length > offset, get(words, start + offset))
            for offset in range(rule.window_words)
        ),
    )


def _gram_hashes(
    word_hashes: Sequence[Column], reach: int, rule: ContaminationRule
) -> list[Column]:
    gram_size = min(rule.gram_words, reach)
    return [
        xxhash64(lit(reach), *word_hashes[i : i + gram_size])
        for i in range(len(word_hashes) - gram_size + 1)
    ]


def _least(hashes: Sequence[Column]) -> Column:
    return least(*hashes) if len(hashes) > 1 else hashes[0]


def _split_into_blocks(documents: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Split documents into blocks of ``WINDOWS_PER_BLOCK`` windows, with their ``words`` and word ``hashes``.

    A document with no words produces one null block.
    """
    words = col("words")

    def slice_block(block_index: Column) -> Column:
        end = least(
            (block_index + 1) * WINDOWS_PER_BLOCK + (rule.window_words - 1), size(words)
        )
        return transform(
            sequence(block_index * WINDOWS_PER_BLOCK, end - 1), lambda i: get(words, i)
        )

    blocks = transform(
        indices(ceil(size(words) / WINDOWS_PER_BLOCK).cast("int")), slice_block
    )
    tokenized = documents.select(
        document_key().alias("key"), _tokenize().alias("words")
    )
    with_counts = tokenized.withColumn("n_words", size(words).cast("long"))
    exploded = with_counts.select(
        "key", "n_words", posexplode_outer(blocks).alias("block", "words")
    )
    return exploded.withColumn("hashes", transform(words, lambda word: xxhash64(word)))


def _winnow(
    blocks: DataFrame, reaches: Sequence[int], rule: ContaminationRule
) -> DataFrame:
    """Select k-gram fingerprints by winnowing.

    Each row has the ``fingerprint``, the ``first`` window that selected it, and the ``text`` of all windows that could
    select it. A document's first window is always emitted, with a null fingerprint if it has none.
    """
    position = col("at")
    word_hashes = {
        f"hash_{i}": get("hashes", position + (i - 1))
        for i in range(rule.window_words + 1)
    }

    def fingerprint_if_new(reach: int) -> Column:
        """Return the window's fingerprint, or null if its minimum k-gram is unchanged from the previous window."""
        hashes = [col(name) for name in word_hashes][: reach + 1]
        outgoing, *shared, incoming = _gram_hashes(hashes, reach, rule)
        is_new = (
            (position == 0) | (least(outgoing, incoming) <= _least(shared))
            if shared
            else lit(True)
        )
        return when(hashes[-1].isNotNull() & is_new, _least([*shared, incoming]))

    starts = indices(least(greatest(size("hashes"), lit(1)), lit(WINDOWS_PER_BLOCK)))
    windows = blocks.withColumn("at", explode(starts)).withColumns(word_hashes)
    winnowed = windows.select(
        "key",
        "n_words",
        (coalesce("block", lit(0)) * WINDOWS_PER_BLOCK + position).alias("first"),
        array_join(
            F.slice("words", position + 1, 2 * rule.window_words - rule.gram_words), " "
        ).alias("text"),
        explode(array(*map(fingerprint_if_new, reaches))).alias("fingerprint"),
    )
    return winnowed.where("fingerprint IS NOT NULL OR first = 0")


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Explode benchmark items into windows and fingerprint the first ``reach`` words of each.

    Documents are winnowed once per distinct ``reach`` (prefix length). For short items it is rounded down to a power of
    two to limit the number of distinct values.
    """
    reaches = [
        rule.window_words,
        *(
            1 << power
            for power in reversed(range((rule.window_words - 1).bit_length()))
        ),
    ]
    words = col("words")
    length = least(size(words), lit(rule.window_words))
    starts = indices(when(length > 0, size(words) - length + 1))
    ngrams = transform(starts, lambda start: _ngram_text(words, start, length, rule))
    windows = benchmark.select("item_id", _tokenize().alias("words")).select(
        "item_id", explode(ngrams).alias("window")
    )
    word_hashes = [xxhash64(get(words, i)) for i in range(rule.window_words)]
    fingerprints = {
        reach: _least(_gram_hashes(word_hashes[:reach], reach, rule))
        for reach in reaches
    }
    return windows.withColumn("words", split("window", " ")).select(
        "item_id",
        "window",
        length.alias("length"),
        coalesce(*(when(length >= reach, reach) for reach in reaches)).alias("reach"),
        coalesce(
            *(when(length >= reach, fingerprints[reach]) for reach in reaches)
        ).alias("fingerprint"),
    )


def _find_seeds(
    documents: DataFrame,
    windows: DataFrame,
    reaches: Sequence[int],
    rule: ContaminationRule,
) -> DataFrame:
    """Find document fingerprints that occur in the benchmark, with the ``lengths`` of the matching benchmark windows.

    Every document produces at least one row, so its ``n_words`` is available even without a match.
    """
    winnowed = _winnow(_split_into_blocks(documents, rule), reaches, rule)
    benchmark_fingerprints = windows.groupBy("fingerprint").agg(
        collect_set("length").alias("lengths")
    )
    joined = _join_benchmark(
        winnowed, benchmark_fingerprints, "fingerprint", 4 * size("lengths"), "left"
    )
    is_hit = col("lengths").isNotNull()
    seeds = joined.where(is_hit | (col("first") == 0))
    return seeds.select(
        "key", "n_words", "lengths", "first", when(is_hit, col("text")).alias("text")
    )


def _extend_seeds(
    seeds: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Extend seeds to full windows and keep those that exactly match a benchmark window.

    Returns ``key``, ``start``, ``end`` and ``window``. The result may contain duplicates.
    """
    length, offset = col("length"), col("step")
    hits = seeds.select("key", "first", "lengths", split("text", " ").alias("words"))
    offsets = indices(greatest(length - (rule.gram_words - 1), lit(1)))
    exploded = hits.withColumn("length", explode("lengths")).withColumn(
        "step", explode(offsets)
    )
    candidates = exploded.select(
        "key",
        (col("first") + offset).alias("start"),
        (col("first") + least(offset + length, size("words"))).alias("end"),
        array_join(F.slice("words", offset + 1, length), " ").alias("window"),
    )
    return _join_benchmark(
        candidates,
        windows.select("window").distinct(),
        "window",
        octet_length("window"),
    )


def _join_benchmark(
    rows: DataFrame,
    benchmark_rows: DataFrame,
    on: str,
    row_bytes: Column,
    how: str = "inner",
) -> DataFrame:
    """Join document rows to benchmark rows, broadcasting the benchmark side if it fits in ``BROADCAST_BYTES``.

    Otherwise use a salted sort-merge join to avoid skew from passages that many documents quote.
    """
    benchmark_rows, metrics = materialize_with_metrics(
        benchmark_rows, size=F.sum(row_bytes + ROW_OVERHEAD_BYTES)
    )
    if (metrics["size"] or 0) <= BROADCAST_BYTES:
        return rows.join(broadcast(benchmark_rows), on, how)
    salted_rows = rows.withColumn("salt", pmod(F.hash("key"), lit(NUM_SALTS)))
    salted_benchmark = benchmark_rows.withColumn(
        "salt", explode(indices(lit(NUM_SALTS)))
    )
    return salted_rows.join(salted_benchmark.hint("merge"), [on, "salt"], how).drop(
        "salt"
    )
