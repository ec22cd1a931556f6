"""Filter rows by a set of keys while avoiding a shuffle of the non-matching rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.functions.columns import is_true
from tillhouse.storage.scratch import materialize

IS_CANDIDATE = "is_candidate"
KEYS_PER_WORD = 4  # gives a false positive rate of about 1 in 200
MOST_WORDS = (
    2_000_000  # caps the broadcast size; more keys only raise the false positive rate
)


@dataclass(frozen=True)
class KeySet:
    """A set of at most ``size`` distinct ``keys``, whose column types must match those of the rows being filtered.

    Small sets are broadcast. Large sets broadcast a Bloom filter, and only rows that pass it are joined to the keys.
    """

    keys: DataFrame
    size: int
    are_few: bool

    def flagged(self, rows: DataFrame) -> DataFrame:
        """Add ``IS_CANDIDATE``, which is true for every row whose key is in the set. False positives are possible."""
        key_cols = self.keys.columns
        if self.are_few:
            joined = rows.join(
                broadcast(self.keys.withColumn(IS_CANDIDATE, lit(True))),
                key_cols,
                "left",
            )
            return joined.select(
                *rows.columns, is_true(IS_CANDIDATE).alias(IS_CANDIDATE)
            )
        joined = rows.withColumn("filter_word", self._word).join(
            broadcast(self._filter), "filter_word", "left"
        )
        has_all_bits = (
            bitwise_not("filter_bits").bitwiseAND(_bloom_bit_mask(key_cols)) == 0
        )
        return joined.select(*rows.columns, is_true(has_all_bits).alias(IS_CANDIDATE))

    def matching(self, rows: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
        """Return exactly the rows whose key is in the set, joined to ``lookup`` (one row per key) if given."""
        other, how = (self.keys, "left_semi") if lookup is None else (lookup, "inner")
        return self._join(
            rows if self.are_few else self._sifted(rows, True), other, how
        )

    def others(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return exactly the rows whose key is not in the set, as (unshuffled rows, shuffled false positives)."""
        if self.are_few:
            return self._join(rows, self.keys, "left_anti").select(
                *rows.columns
            ), rows.limit(0)
        false_positives = self._join(self._sifted(rows, True), self.keys, "left_anti")
        return self._sifted(rows, False), false_positives.select(*rows.columns)

    def _sifted(self, rows: DataFrame, is_candidate: bool) -> DataFrame:
        return (
            self.flagged(rows)
            .where(col(IS_CANDIDATE) == is_candidate)
            .drop(IS_CANDIDATE)
        )

    def _join(self, rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
        hinted = (
            other.hint("broadcast" if self.are_few else "merge")
            if self.size
            else other.limit(0)
        )
        return rows.join(hinted, self.keys.columns, how)

    @property
    def _word(self) -> Column:
        num_words = min(self.size // KEYS_PER_WORD + 1, MOST_WORDS)
        return shiftrightunsigned(xxhash64(*self.keys.columns), 24) % num_words

    @cached_property
    def _filter(self) -> DataFrame:
        keys_by_word = self.keys.groupBy(self._word.alias("filter_word"))
        return materialize(
            keys_by_word.agg(
                bit_or(_bloom_bit_mask(self.keys.columns)).alias("filter_bits")
            )
        )


def _bloom_bit_mask(key: Sequence[str]) -> Column:
    """Build a 64-bit mask from four bit positions, taken from the lowest 24 bits of the key's hash."""
    positions = (
        shiftright(xxhash64(*key), shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        ),
    )
