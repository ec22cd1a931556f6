"""URL filtering: allow or block pages by explicit rules, falling back to host reputation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from tillhouse.functions.columns import bind
from tillhouse.llm.corpus import read_table
from tillhouse.llm.expressions import ascii_lower
from tillhouse.llm.joins import salted_join
from tillhouse.llm.reputation import (
    beta_quantile,
    compute_host_reputation,
    normalize_host,
)

ALLOW, BLOCK = "allow", "block"

# Manually curated rules. Each matches a host (including its subdomains) and a path prefix.
DEFAULT_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*+>?"
MIN_WORDS = 10


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str] = DEFAULT_RULES,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share_bound`` for each input row.

    ``is_bad`` is the page's label, or null if unlabelled. The longest matching rule applies. If none matches, a page is
    blocked when its host's share of bad pages exceeds ``max_bad_share`` at the given ``confidence``;
    ``bad_share_bound`` is the corresponding posterior lower bound. With no labels, only rules can block a page.

    URLs that are null or lack ``://`` get an empty host and path, and share one reputation. Duplicate rows are
    preserved and counted individually. Other columns are ignored, and empty input produces empty output.
    """
    url = coalesce("url", lit(""))
    host = ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    site = normalize_host(host).alias("site")
    lower_bound = F.round(beta_quantile(col("alpha"), col("beta"), 1 - confidence), 6)
    reputation = compute_host_reputation(pages.select(site, is_bad.alias("is_bad")))
    site_bounds = reputation.select(
        "site", lower_bound.alias("bad_share_bound"), col("pages").alias("uses")
    )

    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), site)
    scored = salted_join(parsed, site_bounds, "site", spread_by="page_id").withColumn(
        "fit", _match_longest_rule(rules)
    )
    reputation_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("fit.verdict", reputation_verdict)
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "bad_share_bound",
    )


def is_junk_page(html: Column) -> Column:
    """Flag pages with excessive all-caps words, repetition or symbols, as a heuristic label for unreviewed crawls.

    Returns null for pages with fewer than ``MIN_WORDS`` words.
    """

    def is_low_quality(words: Column) -> Column:
        noisy_word_count = size(
            F.filter(
                words,
                lambda word: word.rlike(
                    r"^\P{L}+$|^\p{Lu}{2,}\P{L}*$|[\p{P}\p{S}]{3}$"
                ),
            )
        )
        is_repetitive = 5 * size(array_distinct(words)) < least(size(words), lit(1000))
        return when(
            size(words) >= MIN_WORDS,
            (3 * noisy_word_count > size(words)) | is_repetitive,
        )

    return bind(
        regexp_extract_all(regexp_replace(html, MARKUP_PATTERN, " "), lit(r"\S+"), 0),
        is_low_quality,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL, scoring each host by its share of junk pages."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), is_junk_page(col("html"))
    )


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``. Ties go to the longer host."""
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            "A rule is a host, a slash and the start of a path; its verdict is allow or block."
        )

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        return when(
            is_match, struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        )

    longest_first = sorted(
        rules, key=lambda rule: (len(rule), rule.index("/")), reverse=True
    )
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )
