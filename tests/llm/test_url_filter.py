import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.comparing import rows_of
from tests.llm.samples import (
    make_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm.reputation import (
    beta_quantile,
    compute_host_reputation,
    normalize_host,
)
from tillhouse.llm.url_filter import is_junk_page, classify_urls, url_verdicts


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/1?x=/y#z",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/es/http://b.com/", "net", "/es/http://b.com/", "net/es/", "block"),
        ("http://É.example.net/fr", "É.example.net", "/fr", None, "allow"),
        ("http://example.net:80/fr/\n1", "example.net:80", "/fr/\n1", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts = url_verdicts(
        spark,
        write_tables(tmp_path, pages=[(i, case[0]) for i, case in enumerate(cases)]),
    )
    assert not uses_python_udf(verdicts)
    assert rows_of(verdicts.drop("bad_share_bound")) == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def get_blocked_hosts(spark, extra_labels):
    """Classify extra hosts alongside baseline good and spam domains; return blocked hosts beyond the expected spam.

    Each character of a host's labels is one page: "g" (good), "b" (bad) or "?" (unlabeled).
    """
    host_labels = {
        f"h{host}.good{domain}.example": "g" * 20
        for host in range(5)
        for domain in range(8)
    }
    host_labels |= {
        f"h{host}.spam.example": "b" * 20 for host in range(9)
    } | extra_labels
    rows = [
        (f"http://{host}/", label)
        for host, labels in host_labels.items()
        for label in labels
    ]
    pages = make_df(
        spark, "pages", [(page_id, *row) for page_id, row in enumerate(rows)]
    )
    verdicts = classify_urls(
        pages, nullif(col("html"), lit("?")) == "b", rules={"h8.spam.example/": "allow"}
    )
    assert verdicts.count() == len(rows)
    blocked_hosts = {
        host for (host,) in rows_of(verdicts.where("verdict = 'block'"), "host")
    }
    spam_hosts = {f"h{host}.spam.example" for host in range(8)}
    assert spam_hosts <= blocked_hosts
    return blocked_hosts - spam_hosts


def test_host_with_few_pages_falls_back_to_domain_prior(spark):
    host_labels = {
        "new.spam.example": "?",
        "slip.good0.example": "b",
        "new.other.example": "?",
    }
    assert get_blocked_hosts(spark, host_labels) == {"new.spam.example"}


def test_host_with_many_pages_overrides_domain_prior(spark, many_partitions):
    host_labels = {
        "honest.spam.example": "g" * 30,
        "hacked.good1.example": "b" * 30,
        "hot.good2.example": "g" * 2500,
    }
    host_labels |= {"slip.good0.example": "b", "user@H0.spam.example.:8080": "?"}
    assert get_blocked_hosts(spark, host_labels) == {
        "hacked.good1.example",
        "user@h0.spam.example.:8080",
    }


def test_prior_strength_is_estimated_from_hosts(spark):
    rng = np.random.default_rng(0)
    bad_pages = rng.binomial(12, rng.beta(2, 8, 2000))
    rows = [
        (f"h{host}.one.example", page < bad)
        for host, bad in enumerate(bad_pages.tolist())
        for page in range(12)
    ]
    posterior = compute_host_reputation(
        spark.createDataFrame(rows, "site string, is_bad boolean")
    ).first()
    assert (
        posterior.alpha - posterior.bad,
        posterior.beta - 12 + posterior.bad,
    ) == pytest.approx((2, 8), rel=0.2)


def test_extracts_domain_and_suffix(spark):
    hosts = [
        "a.b.example.co.uk",
        "co.uk",
        "www.example.org:80",
        "localhost",
        "192.0.2.1",
        "[2001:db8::1]:80",
        "",
    ]
    pages = spark.createDataFrame(
        [(host, None) for host in hosts], "host string, is_bad boolean"
    )
    assert rows_of(
        compute_host_reputation(pages.withColumn("site", normalize_host(col("host")))),
        "domain",
        "suffix",
    ) == [
        ("", ""),
        ("192.0.2.1", ""),
        ("[2001:db8::1]", ""),
        ("co.uk", "co.uk"),
        ("example.co.uk", "co.uk"),
        ("example.org", "org"),
        ("localhost", "localhost"),
    ]


@pytest.mark.parametrize("probability", [0.05, 0.95])
def test_beta_quantiles_approximate_sample_quantiles(spark, probability):
    shapes = [
        (alpha, beta) for alpha in (1.0, 3.0, 40.0, 900.0) for beta in (1.0, 2.5, 70.0)
    ]
    quantile = beta_quantile(col("alpha"), col("beta"), probability)
    quantiles = spark.createDataFrame(shapes, "alpha double, beta double").select(
        quantile
    )
    sampled = [
        np.quantile(np.random.default_rng(0).beta(*shape, 100_000), probability)
        for shape in shapes
    ]
    assert [value for (value,) in quantiles.collect()] == pytest.approx(
        sampled, abs=0.015
    )


def test_distinguishes_junk_pages_from_prose(spark):
    text = generate_text(random.Random(7), 100_000)
    bodies = [
        text,
        text.upper(),
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
        "buy now " * 99,
        "short",
    ]
    pages = [
        f"<script>{'x = 1; ' * 99}</script><p class='a b'>{body}</p><"
        for body in bodies
    ]
    result = make_df(
        spark, "pages", [(1, None, html) for html in [*pages, None]]
    ).select(is_junk_page(col("html")))
    assert [is_junk for (is_junk,) in result.collect()] == [
        False,
        True,
        True,
        True,
        True,
        None,
        None,
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages = with_conflicting_columns(
        make_df(spark, "pages", [(1, "http://a.example/")] * 2 + [(None, None)])
    )
    verdicts = classify_urls(pages, lit(False))
    assert rows_of(verdicts, "page_id", "verdict") == [
        (None, "allow"),
        (1, "allow"),
        (1, "allow"),
    ]
    assert classify_urls(make_df(spark, "pages", []), lit(True)).isEmpty()
