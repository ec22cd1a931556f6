"""Empirical Bayes reputation scoring for web hosts.

The bad-page rate has a beta prior at each level of the hierarchy: a suffix's prior is centred on the global rate, a
registered domain's on its suffix, and a host's on its domain. Each level's prior strength is estimated from the
variance between its groups. Hosts with few labelled pages shrink towards their parent's rate, while hosts with many
stay close to their observed rate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    try_divide,
    when,
)

from tillhouse.llm.joins import salted_join
from tillhouse.storage.scratch import materialize_with_metrics

LEVELS = ("suffix", "domain", "site")

# Common two-label public suffixes. For any other host, the last label is treated as the suffix.
MULTI_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
        "co.in",
        "co.jp",
        "co.kr",
    ),
    *(
        "com.ar",
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "com.tw",
        "blogspot.com",
        "github.io",
    ),
)

# Bounds on the prior strength, expressed as a pseudo-count of pages.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from an already lower-cased URL authority."""
    return regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")


def compute_host_reputation(
    pages: DataFrame, multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES
) -> DataFrame:
    """Compute the posterior ``alpha`` and ``beta`` of each site's bad-page rate from (``site``, ``is_bad``) rows.

    The output also includes ``domain``, ``suffix`` and the counts ``pages``, ``labelled`` and ``bad``. A null
    ``is_bad`` marks an unlabelled page. Each IP address is its own domain, and all of them share the empty suffix.
    """
    suffix_pattern = "|".join([*map(re.escape, multi_label_suffixes), "[^.]*"])
    is_ip = col("site").rlike(r"^(\[.*\]|[\d.]+)\z")
    sites = pages.groupBy("site").agg(
        count("*").alias("pages"),
        count("is_bad").alias("labelled"),
        count_if("is_bad").alias("bad"),
    )
    sites = sites.withColumns(
        {
            "domain": when(is_ip, col("site")).otherwise(
                _extract_host_suffix(rf"(?:[^.]*\.)?(?:{suffix_pattern})")
            ),
            "suffix": when(is_ip, "").otherwise(_extract_host_suffix(suffix_pattern)),
        }
    )
    sites, totals = materialize_with_metrics(
        sites, labelled=F.sum("labelled"), bad=F.sum("bad")
    )
    global_rate = ((totals["bad"] or 0) + 1) / ((totals["labelled"] or 0) + 2)

    count_aggs = [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]
    domains = sites.groupBy("suffix", "domain").agg(
        *count_aggs, count("*").alias("children")
    )
    suffixes = domains.groupBy("suffix").agg(*count_aggs, count("*").alias("children"))
    posteriors = _apply_bayesian_shrinkage(
        suffixes.withColumn("prior_rate", lit(global_rate))
    )
    for parent_level, level, groups in zip(
        LEVELS, LEVELS[1:], (domains, sites), strict=False
    ):
        posterior_mean = col("alpha") / (col("alpha") + col("beta"))
        priors = posteriors.select(
            parent_level,
            posterior_mean.alias("prior_rate"),
            col("children").alias("uses"),
        )
        posteriors = _apply_bayesian_shrinkage(
            salted_join(groups, priors, parent_level, spread_by=level)
        )
    return posteriors.select(
        *reversed(LEVELS), "pages", "labelled", "bad", "alpha", "beta"
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a beta quantile using Paulson's cube-root normal approximation for a ratio of gamma variables.

    The error is at most 0.015 when both shape parameters are at least 1, and decreases as they grow. If they are too
    small for the approximation to have a solution, the result is 0 for a lower quantile and 1 for an upper quantile.
    """
    z = NormalDist().inv_cdf(probability)
    if z > 0:
        return 1 - beta_quantile(beta, alpha, 1 - probability)
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a = 1 - var_a
    mean_b = greatest(1 - var_b, lit(0.0))
    margin = mean_a**2 - z * z * var_a
    root = try_divide(
        margin, mean_a * mean_b - z * sqrt(margin * var_b + mean_b**2 * var_a)
    )
    scaled_alpha = alpha * root**3
    return when(
        (mean_a > 0) & (margin > 0),
        coalesce(scaled_alpha / (scaled_alpha + beta), lit(1.0)),
    ).otherwise(0.0)


def _extract_host_suffix(pattern: str) -> Column:
    """Extract the longest sequence of trailing labels in ``site`` that matches ``pattern``."""
    return regexp_extract("site", rf"(?:^|\.)({pattern})\z", 1)


def _apply_bayesian_shrinkage(groups: DataFrame) -> DataFrame:
    """Add each group's posterior, using a beta prior with mean ``prior_rate`` and a strength fitted across all groups.

    In a beta-binomial model, the variance in excess of the binomial variance equals the maximum possible excess divided
    by (strength + 1). The strength is estimated from this relation by the method of moments.
    """
    num_labelled = col("labelled").cast("double")
    num_bad = col("bad")
    rate = least(greatest("prior_rate", lit(1e-9)), lit(1 - 1e-9))
    binomial_variance = num_labelled * rate * (1 - rate)
    weight = when(
        num_labelled > 1, 1 / (num_labelled * (num_labelled + STRONGEST_PRIOR))
    )  # So no large group dominates
    groups, moments = materialize_with_metrics(
        groups,
        excess=F.sum(
            weight * ((num_bad - num_labelled * rate) ** 2 - binomial_variance)
        ),
        possible=F.sum(weight * (num_labelled - 1) * binomial_variance),
    )
    strength = (
        moments["possible"] / moments["excess"] - 1
        if (moments["excess"] or 0) > 0
        else STRONGEST_PRIOR
    )
    strength = round(min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR), 6)
    posterior = {
        "alpha": strength * rate + num_bad,
        "beta": strength * (1 - rate) + (num_labelled - num_bad),
    }
    return groups.withColumns(posterior).drop("prior_rate")
