"""Apply cleaning rules to raw records.

Records are deduplicated to the latest version per key before their values are validated. A sale whose latest version
has quantity 0 was cancelled, and must not fall back to an older version.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from tillhouse.cleaning.rules import CleaningRules
from tillhouse.functions.columns import or_default, sum_where
from tillhouse.functions.text import strip
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.feeds import conform_to_schema

IS_VALID = "flaw IS NULL"
COUNTERS = ("extracted", "valid", "duplicates", "dropped")


def version_error(rules: CleaningRules, updated_at: Column) -> Column:
    """Return an error code if a raw record lacks a required field or a valid timestamp, otherwise null."""
    has_required_fields = reduce(operator.and_, map(rules.feed.has, rules.required))
    return when(~has_required_fields, "missing_field").when(
        updated_at.isNull(), "bad_updated_at"
    )


def parse_key_and_version(
    raw_df: DataFrame, rules: CleaningRules, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse only the columns needed for deduplication: the trimmed key, ``updated_at`` and ``record_id``.

    A record with a ``version_error`` gets the error code in ``fault`` and a null key.
    """
    feed = rules.feed
    versioned_df = conform_to_schema(raw_df, feed).withColumns(
        {"updated_at": feed.version_time, "record_id": col(feed.record_id)}
    )
    checked_df = versioned_df.select(
        *feed.cells,
        *passthrough_cols,
        "record_id",
        version_error(rules, col("updated_at")).alias("fault"),
    )
    return checked_df.withColumns(
        {name: when(isnull("fault"), strip(name)) for name in rules.key}
    )


def get_latest_versions(keyed_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the latest row per key with a ``versions`` count. All null-key records collapse into one extra row."""
    return latest_per_key(
        keyed_df, rules.key, ["updated_at", "record_id"], versions=count("*")
    )


def validate_records(keyed_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean each row's values and add ``is_version`` and ``flaw`` (the first rejection reason, if any)."""
    validation_cols = {"is_version": isnull("fault"), "flaw": coalesce("fault", "flaw")}
    return rules.clean_values(keyed_df).withColumns(validation_cols)


def validate_latest(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Validate the latest version of each key. The remaining columns are parsed only for these versions."""
    return validate_records(
        get_latest_versions(parse_key_and_version(raw_df, rules), rules), rules
    )


def counters() -> dict[str, Column]:
    """Return row count aggregates for ``validate_latest`` output, where extracted = valid + duplicates + dropped."""
    extracted = or_default(F.sum("versions"), 0)
    valid = count_if(expr(IS_VALID))
    duplicates = sum_where(col("is_version"), col("versions") - 1)
    return dict(
        zip(
            COUNTERS,
            (extracted, valid, duplicates, extracted - valid - duplicates),
            strict=True,
        )
    )


def clean_latest(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return one cleaned row per key whose latest version is valid."""
    return _filter_valid_rows(validate_latest(raw_df, rules)).select(*rules.schema)


def validate_each(
    raw_df: DataFrame, rules: CleaningRules, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate every record without deduplicating. ``passthrough_cols`` are left unchanged."""
    return validate_records(
        parse_key_and_version(raw_df, rules, passthrough_cols), rules
    )


def clean_each(
    raw_df: DataFrame, rules: CleaningRules, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Clean and return every valid record, including superseded versions."""
    return _filter_valid_rows(validate_each(raw_df, rules, passthrough_cols)).select(
        *passthrough_cols, *rules.schema
    )


def _filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep valid rows using ``explode``. Spark would push a plain filter down and parse the columns twice."""
    return validated_df.withColumn(
        "kept", explode(when(expr(IS_VALID), array(lit(True))))
    ).drop("kept")
