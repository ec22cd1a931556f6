"""Joins that handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.storage.scratch import materialize

ROWS_PER_SALT = 1_000
MAX_SALTS = 10_000
MAX_SALTED_KEYS = 10_000


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, *, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys to reduce skew.

    ``lookup`` must have one row per join key and a ``uses`` column with that key's row count in ``df``.

    Rows with a hot key are distributed across tasks by a hash of ``spread_by``, and the lookup row is replicated for
    each salt. Only the list of hot keys is broadcast, capped at ``MAX_SALTED_KEYS`` rows; any key beyond the cap holds
    less than ``1 / MAX_SALTED_KEYS`` of the rows and is joined unsalted. The lookup table is materialized first, so
    Spark knows its size and can avoid shuffling ``df`` when the lookup is small.
    """
    num_salts = greatest(
        lit(1), least(ceil(col("uses") / ROWS_PER_SALT), lit(MAX_SALTS))
    )
    lookup = materialize(lookup.withColumn("salts", num_salts).drop("uses"))
    hot_keys = (
        lookup.where("salts > 1")
        .orderBy(desc("salts"), key)
        .limit(MAX_SALTED_KEYS)
        .select(key, "salts")
    )
    salt = pmod(xxhash64(spread_by), coalesce("salts", lit(1)))
    salted_df = (
        df.join(broadcast(hot_keys), key, "left").withColumn("salt", salt).drop("salts")
    )
    salted_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    ).drop("salts")
    return salted_df.join(salted_lookup, [key, "salt"], how).drop("salt")
