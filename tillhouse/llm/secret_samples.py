"""Synthetic labelled strings for training the randomness model when no reviewed findings are available."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    shiftrightunsigned,
    size,
    split,
    transform,
    upper,
    xxhash64,
)

from tillhouse.llm.corpus import sample_by_hash
from tillhouse.llm.expressions import indices

# Alphabets commonly used to encode keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
KEY_LENGTH = 32

# Words that are common in source code identifiers but may not appear in prose.
CODE_WORDS = """
    access account add address api array async auth background base buffer build cache callback check class client
    column command component config connection content context controller count create current data default delete
    directory document element error event exception export factory field file find format function get group handler
    header http image import index input instance interface item json key length library list load local manager map max
    message method model module name number object option output package parameter parse path point policy project
    property public query queue read request resource response result schema server service session set settings size
    source status stream string system table test text thread timeout type update url user util value version view
    window write
""".split()

IDENTIFIERS_PER_VOCABULARY = 8
IDENTIFIER_PARTS = 4


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate (``text``, ``is_random``) training rows for ``RandomnessModel.fit``.

    Positive samples are seeded random strings over the key alphabets. Negative samples are identifiers, paths and
    numbers. Their words come from ``CODE_WORDS`` and from at most ``max_documents`` documents, so that the languages in
    the corpus are treated as non-random.
    """
    doc_hash = xxhash64(lit(seed), "doc_id")
    sample = sample_by_hash(
        documents.select(doc_hash.alias("draw"), "text"),
        xxhash64("draw", "text"),
        max_documents,
    )
    lowercase_words = regexp_extract_all(
        "text", lit(r"(?<!\S)[a-z]{2,15}(?=[\s.,])"), 0
    )
    corpus_vocabularies = sample.select("draw", lowercase_words.alias("words")).where(
        size("words") > 0
    )
    draws = documents.sparkSession.range(max_documents).select(
        xxhash64(lit(seed), "id").alias("draw")
    )
    vocabularies = corpus_vocabularies.union(
        draws.select("draw", split(lit(" ".join(CODE_WORDS)), " "))
    )

    sample_seeds = transform(
        indices(lit(IDENTIFIERS_PER_VOCABULARY)), lambda i: xxhash64("draw", i)
    )
    negatives = vocabularies.select(
        explode(transform(sample_seeds, _random_identifier)), lit(False)
    )
    positives = draws.select(explode(transform(sample_seeds, _random_key)), lit(True))
    return negatives.union(positives).toDF("text", "is_random")


def _choice(options: Column, *draw: Column) -> Column:
    return get(options, pmod(xxhash64(*draw), size(options)).cast("int"))


def _random_identifier(draw: Column) -> Column:
    words = [_choice(col("words"), draw, lit(i)) for i in range(IDENTIFIER_PARTS)]
    capitalised = [initcap(word) for word in words]
    digits = shiftrightunsigned(draw, 1).cast("string")
    number = right(digits, pmod(draw, lit(4)).cast("int") + 1)
    styles = array(
        concat(*words),
        concat(words[0], *capitalised[1:]),
        concat(*capitalised, number),
        concat(upper(words[0]), *capitalised[1:]),
        concat_ws("_", *words),
        upper(concat_ws("_", *words)),
        upper(concat(*words)),
        concat_ws("-", *words[:2], number, *words[2:]),
        concat_ws("/", *words[1:], number, capitalised[0]),
        digits,
        regexp_replace(digits, r"(\d{4})(?=\d)", "$1-"),
    )
    return _choice(styles, draw)


def _random_key(draw: Column) -> Column:
    alphabet = _choice(array(*(split(lit(chars), "") for chars in KEY_ALPHABETS)), draw)
    return array_join(
        transform(indices(lit(KEY_LENGTH)), lambda i: _choice(alphabet, draw, i)), ""
    )
